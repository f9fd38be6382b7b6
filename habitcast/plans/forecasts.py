"""Forecast jobs: when will each tenant user next be active?

Activity is placed on a 15-minute grid of the two weeks before ``as_of``; each user's series is
packed into one array row; a per-user model forecasts 200 slots ahead; slots whose forecast is
above a threshold become the user's next active times.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.functions.keys import content_row_key, random_row_key
from habitcast.operators import forecast as fc
from habitcast.operators.series import (
    KEY_COLS, Grid, active_slots, pack_series, slot_counts, time_grid, to_instants, dense_rows, utc,
    window_observations,
)
from habitcast.operators.cleaning import activity_observations
from habitcast.plans.activity import daily_activity
from habitcast.plans.sql_fragments import OBSERVATIONS_CTE
from habitcast.session import Stage, ensure_utc
from habitcast.sources.cells import cells_to_rows
from habitcast.sources.sinks import read_sink, write_table
from habitcast.sources.tables import read_input, require_input

AS_OF = utc("2026-03-30T00:00:00Z")
FITTED_AT = utc("2026-03-23T00:00:00Z")
BACKTEST_CUTOFF = utc("2026-03-26T00:00:00Z")
ORDER = (100, 0, 1)
HORIZON = 200
FIXED_THRESHOLD = 0.025
FORECAST_TABLE = "time_forecasts"
MODEL_TABLE = "activity_models"


def default_grid(as_of: datetime = AS_OF) -> Grid:
    return time_grid(as_of, timedelta(days=14), timedelta(minutes=15))


def _activity(spark: SparkSession, root: str, grid: Grid, daily: str | None = None) -> DataFrame:
    """Activity to place on ``grid``: the raw log, or the grid's days of the daily table at ``daily``."""
    ensure_utc(spark)
    if daily is None:
        return read_input(spark, root, "user_times")
    return daily_activity(spark, daily).read(grid.start.date(), grid.end.date())


def series_from_activity(user_times: DataFrame, grid: Grid) -> DataFrame:
    """Packed 0/1 series ``(enterpriseid, userid, values, n_active)`` of keys active in the grid."""
    return pack_series(active_slots(slot_counts(window_observations(user_times, grid), grid)), grid)



# ---------------------------------------------------------------------------------------------
# Grid and series


def activity_slot_counts(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Sparse counts of stored activities per tenant user and grid slot."""
    grid = default_grid(as_of)
    return slot_counts(window_observations(_activity(spark, root, grid), grid), grid)


def activity_series(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """One packed 0/1 vector of 1,344 slots per tenant user active in the window."""
    grid = default_grid(as_of)
    return series_from_activity(_activity(spark, root, grid), grid)


def align_activity(spark: SparkSession, root: str, as_of: datetime = AS_OF, daily: str | None = None) -> DataFrame:
    """Dense 0/1 rows, every slot of every active tenant user (gaps filled with 0.0)."""
    grid = default_grid(as_of)
    return dense_rows(_active(spark, root, grid, daily), grid)


def activity_instants(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """One row per active grid instant listing the active tenant user keys."""
    grid = default_grid(as_of)
    return to_instants(slot_counts(window_observations(_activity(spark, root, grid), grid), grid), grid)


# ---------------------------------------------------------------------------------------------
# First-order autoregression (exact, all in Spark SQL functions)


def _active(spark: SparkSession, root: str, grid: Grid, daily: str | None = None) -> DataFrame:
    return active_from_activity(_activity(spark, root, grid, daily), grid)


def fit_ar1_per_user(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """OLS AR(1) with intercept per tenant user, with the series mean and a status."""
    grid = default_grid(as_of)
    return fc.fit_ar1(_active(spark, root, grid), grid.size).select(
        *KEY_COLS, "intercept", "phi", "key_mean", "status")


def _ar1_forecasts(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    grid = default_grid(as_of)
    return fc.forecast_ar1(fc.fit_ar1(_active(spark, root, grid), grid.size), HORIZON)


def forecast_ar1(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """AR(1) forecasts, 200 rows per tenant user (step 0 falls on ``as_of``)."""
    f = _ar1_forecasts(spark, root, as_of)
    return f.select(*KEY_COLS, F.posexplode("forecast").alias("step", "forecast"), "key_mean").select(
        *KEY_COLS, F.col("step").cast("int"), "forecast", "key_mean")


def active_forecast_times(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Future slots whose AR(1) forecast exceeds 0.025, dated from ``as_of``."""
    return fc.active_times(_ar1_forecasts(spark, root, as_of), as_of, FIXED_THRESHOLD)


def next_active_times(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per tenant user: the kept AR(1) forecast times as the stored next-times text."""
    f = _ar1_forecasts(spark, root, as_of)
    return f.select(*KEY_COLS, fc.next_times_text(F.col("forecast"), F.lit(FIXED_THRESHOLD), as_of).alias("next_times"),
                    F.lit(1.0).alias("score"))


def forecast_activity_times_ar1(spark: SparkSession, root: str, sink: str | None = FORECAST_TABLE,
                                as_of: datetime = AS_OF) -> DataFrame:
    """Exact forecast job: AR(1) per user, fixed threshold, content row keys; overwrite the table."""
    f = _ar1_forecasts(spark, _guard(spark, root), as_of)
    rows = f.select(
        content_row_key(*KEY_COLS).alias("row_key"), *KEY_COLS,
        fc.next_times_text(F.col("forecast"), F.lit(FIXED_THRESHOLD), as_of).alias("next_times"),
        F.lit(1.0).alias("score"))
    if sink:
        rows = Stage(spark, "forecast_ar1").put(rows, "rows")
        write_table(rows, sink, "overwrite")
    return rows


# ---------------------------------------------------------------------------------------------
# ARIMA(100, 0, 1)


def _guard(spark: SparkSession, root: str) -> str:
    ensure_utc(spark)
    require_input(spark, root, "user_times")
    return root


def _arima(active: DataFrame, grid: Grid, order=ORDER, horizon: int = HORIZON) -> DataFrame:
    return fc.fit_forecast_arima(active, grid.size, order, horizon)


def active_from_activity(user_times: DataFrame, grid: Grid) -> DataFrame:
    """Sorted active slots ``(enterpriseid, userid, slots)`` of keys active in the grid."""
    return active_slots(slot_counts(window_observations(user_times, grid), grid))


def fit_arima_per_user(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """ARIMA(100, 0, 1) coefficients per tenant user (intercept, AR, MA, innovation variance)."""
    grid = default_grid(as_of)
    return _arima(_active(spark, root, grid), grid).select(
        *KEY_COLS, "intercept", "ar", "ma", "sigma2", "key_mean", "status")


def forecast_arima_per_user(spark: SparkSession, root: str, as_of: datetime = AS_OF) -> DataFrame:
    """ARIMA(100, 0, 1) forecasts, 200 rows per tenant user."""
    grid = default_grid(as_of)
    f = _arima(_active(spark, root, grid), grid)
    return f.select(*KEY_COLS, F.posexplode("forecast").alias("step", "forecast"), "key_mean", "status").select(
        *KEY_COLS, F.col("step").cast("int"), "forecast", "key_mean", "status")


def forecast_rows(active: DataFrame, grid: Grid, as_of: datetime = AS_OF, order=ORDER,
                  horizon: int = HORIZON) -> DataFrame:
    """Forecast-table rows ``(row_key, enterpriseid, userid, next_times, score)``."""
    f = _arima(active, grid, order, horizon)
    return f.select(
        random_row_key().alias("row_key"), *KEY_COLS,
        fc.next_times_text(F.col("forecast"), fc.default_threshold(), as_of).alias("next_times"),
        F.lit(1.0).alias("score"))


def forecast_activity_times(spark: SparkSession, root: str, sink: str | None = FORECAST_TABLE,
                            as_of: datetime = AS_OF, order=ORDER, horizon: int = HORIZON,
                            daily: str | None = None) -> DataFrame:
    """The forecast job: ARIMA(100, 0, 1) per user, threshold min(0.5, 2 x mean); overwrite.

    ``as_of`` ends the two-week grid and is the time of forecast step 0. With ``daily``, activity
    comes from that daily table, of which only the grid's days are read. The result is staged
    once (fixing its random row keys) before it replaces the table, so a rerun after a stop leaves
    exactly one row per user.
    """
    grid = default_grid(as_of)
    active = _active(spark, _guard(spark, root) if daily is None else root, grid, daily)
    rows = forecast_rows(active, grid, as_of, order, horizon)
    result = Stage(spark, "forecast_activity_times").put(rows, "rows")
    if sink:
        write_table(result, sink, "overwrite")
    return result


def forecast_activity_times_from_cells(spark: SparkSession, root: str, sink: str | None = FORECAST_TABLE,
                                       as_of: datetime = AS_OF) -> DataFrame:
    """The forecast job reading activity rows from the wide-column cell table."""
    ensure_utc(spark)
    rows = cells_to_rows(require_input(spark, root, "activity_cells"), ["enterpriseid", "userid", "created_at"])
    grid = default_grid(as_of)
    result = Stage(spark, "forecast_from_cells").put(forecast_rows(active_from_activity(rows, grid), grid, as_of), "rows")
    if sink:
        write_table(result, sink, "overwrite")
    return result


def store_activity_models(spark: SparkSession, root: str, sink: str = MODEL_TABLE, fitted_at: datetime = FITTED_AT,
                          order=ORDER, daily: str | None = None) -> None:
    """Fit every tenant user's model on the two weeks before ``fitted_at`` and write them to a table."""
    grid = default_grid(fitted_at)
    write_table(fc.fit_arima_models(_active(spark, root, grid, daily), grid.size, order), sink, "overwrite")


def forecast_from_stored_models(spark: SparkSession, root: str, models: str = MODEL_TABLE, as_of: datetime = AS_OF,
                                order=ORDER, horizon: int = HORIZON, daily: str | None = None) -> DataFrame:
    """Next active times ``(enterpriseid, userid, has_fit, next_times)`` from stored models, without fitting.

    Each model continues its user's series of the two weeks before ``as_of``. Users without a model
    have no next times until the models are fitted again.
    """
    grid = default_grid(as_of)
    f = fc.forecast_from_models(_active(spark, root, grid, daily), read_sink(spark, models), grid.size, order, horizon)
    times = fc.next_times_text(F.col("forecast"), fc.default_threshold(), as_of)
    return f.select(*KEY_COLS, "has_fit", F.when(F.col("has_fit"), times).otherwise("").alias("next_times"))


def forecast_from_stored_fits(spark: SparkSession, root: str, models: str = MODEL_TABLE, fitted_at: datetime = FITTED_AT,
                              as_of: datetime = AS_OF) -> DataFrame:
    """Fit and store all models as of one day, then forecast a later day from them and newer activity."""
    store_activity_models(spark, _guard(spark, root), models, fitted_at)
    return forecast_from_stored_models(spark, root, models, as_of)


def forecast_backtest(spark: SparkSession, root: str, cutoff: datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Forecast from the two weeks before ``cutoff`` and compare the picked slots with what followed.

    ``n_actual``: steps 0..199 after the cutoff holding any observation of the key;
    ``n_predicted``: picked steps; ``n_hit``: both.
    """
    grid = default_grid(cutoff)
    user_times = _activity(spark, root, grid)
    f = _arima(active_from_activity(user_times, grid), grid)
    picked = f.select(*KEY_COLS, fc.picked_steps(F.col("forecast"), fc.default_threshold()).alias("picked"))
    after = Grid(cutoff, grid.step_seconds, HORIZON)
    obs = activity_observations(user_times).where(after.contains(F.col("timestamp")))
    actual = obs.groupBy(*KEY_COLS).agg(F.collect_set(after.slot_of(F.col("timestamp")).cast("int")).alias("actual"))
    joined = picked.join(actual, KEY_COLS, "left")
    act = F.coalesce(F.col("actual"), F.array().cast("array<int>"))
    return joined.select(
        *KEY_COLS, F.size(act).alias("n_actual"), F.size("picked").alias("n_predicted"),
        F.size(F.array_intersect(F.col("picked"), act)).alias("n_hit"))


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name) for the jobs whose answer is fixed.
# Grid: 1,344 slots of 15 minutes from 2026-03-16 00:00 UTC to as_of 2026-03-30 00:00 UTC.

_SLOTS_CTE = (
    f"{OBSERVATIONS_CTE}, w AS (SELECT *, CAST(floor((epoch(ts) - epoch(TIMESTAMP '2026-03-16 00:00:00')) / 900) "
    "AS BIGINT) AS slot FROM obs WHERE ts >= TIMESTAMP '2026-03-16 00:00:00' AND ts < TIMESTAMP '2026-03-30 00:00:00')")

ACTIVITY_SLOT_COUNTS_SQL = (
    f"WITH {_SLOTS_CTE} SELECT enterpriseid, userid, slot, "
    "TIMESTAMP '2026-03-16 00:00:00' + to_minutes(slot * 15) AS slot_ts, count(*) AS n FROM w GROUP BY ALL")

_DENSE_CTE = (
    f"{_SLOTS_CTE}, k AS (SELECT DISTINCT enterpriseid, userid FROM w), "
    "a AS (SELECT DISTINCT enterpriseid, userid, slot FROM w), "
    "d AS (SELECT k.enterpriseid, k.userid, g.slot, CASE WHEN a.slot IS NULL THEN 0.0 ELSE 1.0 END AS value "
    "FROM k CROSS JOIN (SELECT range AS slot FROM range(1344)) g "
    "LEFT JOIN a ON a.enterpriseid = k.enterpriseid AND a.userid = k.userid AND a.slot = g.slot)")

ALIGN_ACTIVITY_SQL = (
    f"WITH {_DENSE_CTE} SELECT enterpriseid, userid, slot, "
    "TIMESTAMP '2026-03-16 00:00:00' + to_minutes(slot * 15) AS slot_ts, value FROM d")

ACTIVITY_SERIES_SQL = (
    f"WITH {_DENSE_CTE} SELECT enterpriseid, userid, list(value ORDER BY slot) AS \"values\", "
    "CAST(sum(value) AS INTEGER) AS n_active FROM d GROUP BY enterpriseid, userid")

ACTIVITY_INSTANTS_SQL = (
    f"WITH {_SLOTS_CTE}, a AS (SELECT DISTINCT slot, enterpriseid || '::' || userid AS key FROM w) "
    "SELECT TIMESTAMP '2026-03-16 00:00:00' + to_minutes(slot * 15) AS slot_ts, "
    "list({'key': key, 'value': 1.0::DOUBLE} ORDER BY key) AS entries, CAST(count(*) AS INTEGER) AS n_keys "
    "FROM a GROUP BY slot")

_AR1_FITS_CTE = (
    f"{_DENSE_CTE}, l AS (SELECT enterpriseid, userid, value AS y, "
    "lag(value) OVER (PARTITION BY enterpriseid, userid ORDER BY slot) AS x FROM d), "
    "s AS (SELECT enterpriseid, userid, regr_slope(y, x) AS slope, regr_intercept(y, x) AS icpt, "
    "var_pop(x) AS vx FROM l WHERE x IS NOT NULL GROUP BY ALL), "
    "m AS (SELECT enterpriseid, userid, avg(value) AS key_mean, "
    "max(CASE WHEN slot = 1343 THEN value END) AS last FROM d GROUP BY ALL), "
    "fits AS (SELECT enterpriseid, userid, CASE WHEN vx > 0 THEN icpt ELSE key_mean END AS intercept, "
    "CASE WHEN vx > 0 THEN slope ELSE 0.0 END AS phi, key_mean, last, "
    "CASE WHEN vx > 0 THEN 'ok' ELSE 'mean' END AS status FROM s JOIN m USING (enterpriseid, userid))")

FIT_AR1_PER_USER_SQL = f"WITH {_AR1_FITS_CTE} SELECT enterpriseid, userid, intercept, phi, key_mean, status FROM fits"

_AR1_FORECAST_CTE = (
    f"RECURSIVE {_AR1_FITS_CTE}, f(enterpriseid, userid, step, forecast) AS ("
    "SELECT enterpriseid, userid, 0, intercept + phi * last FROM fits UNION ALL "
    "SELECT f.enterpriseid, f.userid, f.step + 1, fits.intercept + fits.phi * f.forecast FROM f "
    "JOIN fits USING (enterpriseid, userid) WHERE f.step < 199)")

FORECAST_AR1_SQL = (
    f"WITH {_AR1_FORECAST_CTE} SELECT f.enterpriseid, f.userid, CAST(step AS INTEGER) AS step, forecast, "
    "fits.key_mean FROM f JOIN fits USING (enterpriseid, userid)")

ACTIVE_FORECAST_TIMES_SQL = (
    f"WITH {_AR1_FORECAST_CTE} SELECT enterpriseid, userid, CAST(step AS INTEGER) AS step, "
    "TIMESTAMP '2026-03-30 00:00:00' + to_minutes(step * 15) AS time, forecast FROM f "
    "WHERE NOT isnan(forecast) AND forecast > 0.025")

_NEXT_TIMES_CTE = (
    f"{_AR1_FORECAST_CTE}, t AS (SELECT enterpriseid, userid, string_agg(strftime(TIMESTAMP '2026-03-30 00:00:00' "
    "+ to_minutes(step * 15), '%Y-%m-%dT%H:%M:%S.000Z'), ',' ORDER BY step) AS times FROM f "
    "WHERE NOT isnan(forecast) AND forecast > 0.025 GROUP BY ALL), "
    "n AS (SELECT fits.enterpriseid, fits.userid, coalesce(t.times, '') AS next_times FROM fits "
    "LEFT JOIN t USING (enterpriseid, userid))")

NEXT_ACTIVE_TIMES_SQL = f"WITH {_NEXT_TIMES_CTE} SELECT enterpriseid, userid, next_times, 1.0::DOUBLE AS score FROM n"

_CONTENT_KEY_SQL = (
    "'P1-' || regexp_replace(md5(length(enterpriseid) || ':' || enterpriseid || '|' || length(userid) || ':' "
    "|| userid), '^(.{8})(.{4})(.{4})(.{4})(.{12})$', '\\1-\\2-\\3-\\4-\\5')")

FORECAST_ACTIVITY_TIMES_AR1_SQL = (
    f"WITH {_NEXT_TIMES_CTE} SELECT {_CONTENT_KEY_SQL} AS row_key, enterpriseid, userid, next_times, "
    "1.0::DOUBLE AS score FROM n")


def forecast_backtest_summary(spark: SparkSession, root: str, cutoff: datetime = BACKTEST_CUTOFF) -> DataFrame:
    """Per tenant: how well the picked forecast slots matched the activity after the cutoff.

    ``precision`` is the share of picked slots that were active, ``recall`` the share of active
    slots that were picked (null when there is nothing to divide by), over all the tenant's users.
    """
    per_user = forecast_backtest(spark, root, cutoff)
    sums = per_user.groupBy("enterpriseid").agg(
        F.count("*").alias("n_users"), F.sum("n_actual").cast("long").alias("n_actual"),
        F.sum("n_predicted").cast("long").alias("n_predicted"), F.sum("n_hit").cast("long").alias("n_hit"))
    return sums.select(
        "*",
        F.when(F.col("n_predicted") > 0, F.col("n_hit") / F.col("n_predicted")).alias("precision"),
        F.when(F.col("n_actual") > 0, F.col("n_hit") / F.col("n_actual")).alias("recall"))
