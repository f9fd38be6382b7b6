"""Per-user forecasting of packed activity series, and turning forecasts into active times.

First-order autoregressions are fitted and run entirely with Spark's array functions on each
key's packed series. General ARIMA(p, d, q) fits run NumPy inside ``mapInPandas``; each key is
one row, so the work spreads over keys and no key's data ever leaves its row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DoubleType, StringType, StructField, StructType

from habitcast.functions.times import utc_millis_text
from habitcast.operators.arima import ArimaFit, fit_many, forecast_many, innovations
from habitcast.operators.series import KEY_COLS
from habitcast.session import ship_library


def fit_ar1(active: DataFrame, size: int) -> DataFrame:
    """OLS fit of ``x_t = intercept + phi * x_(t-1)`` per key over t = 1 .. size-1.

    Input ``(enterpriseid, userid, slots)``: the sorted active slots of a 0/1 series of ``size``
    slots. For such a series the least-squares sums are counts over the (small) active set:
    sum x_(t-1) = active slots below size-1, sum x_t = active slots above 0, sum x_(t-1)^2 =
    sum x_(t-1), and sum x_(t-1) x_t = active slots whose predecessor is active. Everything is
    computed with built-in array functions on the key's own row.

    Output adds ``intercept, phi, key_mean, last`` (x_(size-1)) and ``status``. When
    x_0 .. x_(size-2) is constant the slope is undefined: phi = 0, intercept = key_mean,
    status 'mean'.
    """
    slots = F.col("slots")
    m = F.lit(float(size - 1))
    sx = F.size(F.filter(slots, lambda s: s <= size - 2)).cast("double")
    sy = F.size(F.filter(slots, lambda s: s >= 1)).cast("double")
    sxy = F.size(F.array_intersect(slots, F.transform(slots, lambda s: s + 1))).cast("double")
    stats = active.select(
        *KEY_COLS, sx.alias("_sx"), sy.alias("_sy"), sxy.alias("_sxy"),
        (F.size(slots) / F.lit(float(size))).alias("key_mean"),
        F.array_contains(slots, F.lit(size - 1).cast("long")).cast("double").alias("last"),
    )
    sxx_c = F.col("_sx") - F.col("_sx") * F.col("_sx") / m
    sxy_c = F.col("_sxy") - F.col("_sx") * F.col("_sy") / m
    ok = sxx_c > 0
    phi = F.when(ok, sxy_c / sxx_c).otherwise(0.0)
    return stats.select(
        *KEY_COLS,
        F.when(ok, (F.col("_sy") - phi * F.col("_sx")) / m).otherwise(F.col("key_mean")).alias("intercept"),
        phi.alias("phi"), "key_mean", "last",
        F.when(ok, F.lit("ok")).otherwise(F.lit("mean")).alias("status"),
    )


def forecast_ar1(fits: DataFrame, horizon: int = 200) -> DataFrame:
    """Packed AR(1) forecasts ``f_0 = c + phi * x_last``, ``f_s = c + phi * f_(s-1)``.

    Uses the closed form of the recursion, ``f_s = phi^(s+1) x_last + c (1 - phi^(s+1)) / (1 - phi)``
    (``c (s+1)`` when phi = 1), so each step costs O(1).
    """
    c, phi, last = F.col("intercept"), F.col("phi"), F.col("last")

    def step(s: Column) -> Column:
        power = F.pow(phi, s + 1)
        geometric = F.when(phi == 1.0, (s + 1).cast("double")).otherwise((1 - power) / (1 - phi))
        return power * last + c * geometric

    path = F.transform(F.sequence(F.lit(0), F.lit(horizon - 1)), step)
    return fits.select(*KEY_COLS, path.alias("forecast"), "key_mean")


FIT_FIELDS = [
    StructField("intercept", DoubleType()), StructField("ar", ArrayType(DoubleType())),
    StructField("ma", ArrayType(DoubleType())), StructField("sigma2", DoubleType()), StructField("status", StringType()),
]
KEY_FIELDS = [StructField("enterpriseid", StringType()), StructField("userid", StringType())]
LONG_AR = StructField("long_ar", ArrayType(DoubleType()))
KEY_MEAN = StructField("key_mean", DoubleType())
FORECAST = StructField("forecast", ArrayType(DoubleType()))


def _spread(active: DataFrame, partitions: int | None = None) -> DataFrame:
    """Deal the keys over tasks by hash: fitting is CPU-bound, and a key's series is only kilobytes."""
    spark = active.sparkSession
    ship_library(spark)
    parts = partitions or max(int(spark.conf.get("spark.sql.shuffle.partitions")),
                              spark.sparkContext.defaultParallelism)
    # a hash expression, not the key columns: the input is already partitioned by the keys, so
    # a repartition by them would be dropped and the (few, small) partitions coalesced into one
    return active.repartition(parts, F.xxhash64(*KEY_COLS))


def _stretches(batches: Iterable[pd.DataFrame], rows: int = 1_024) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, few at a time: a dense series is much longer than its list of active slots."""
    for pdf in batches:
        for start in range(0, len(pdf), rows):
            yield pdf.iloc[start:start + rows]


def _dense(slots: pd.Series, size: int) -> np.ndarray:
    """The 0/1 series of ``size`` slots of every key, one row each."""
    x = np.zeros((len(slots), size))
    for row, active in zip(x, slots):
        row[np.asarray(active, dtype=np.int64)] = 1.0
    return x


def fit_forecast_arima(active: DataFrame, size: int, order: tuple[int, int, int] = (100, 0, 1),
                       horizon: int = 200, partitions: int | None = None) -> DataFrame:
    """Fit ARIMA(p, d, q) per key and forecast ``horizon`` steps, in one pass per key.

    Input ``(enterpriseid, userid, slots)``: the active slots of each key's 0/1 series of
    ``size`` slots; the dense series is built inside the task, next to the fit. Output
    ``(enterpriseid, userid, intercept, ar, ma, sigma2, status, forecast, key_mean)``.
    """
    p, d, q = order
    schema = StructType([*KEY_FIELDS, *FIT_FIELDS, FORECAST, KEY_MEAN])

    def run(batches):
        for pdf in _stretches(batches):
            x = _dense(pdf["slots"], size)
            fits = fit_many(x, p, d, q)
            paths, statuses = forecast_many(x, fits, d, horizon)
            yield pd.DataFrame({
                "enterpriseid": pdf["enterpriseid"], "userid": pdf["userid"], "intercept": [f.intercept for f in fits],
                "ar": [f.ar for f in fits], "ma": [f.ma for f in fits], "sigma2": [f.sigma2 for f in fits],
                "status": statuses, "forecast": list(paths), "key_mean": x.mean(axis=1)})

    return _spread(active.select(*KEY_COLS, "slots"), partitions).mapInPandas(run, schema)


def fit_arima_models(active: DataFrame, size: int, order: tuple[int, int, int] = (100, 0, 1)) -> DataFrame:
    """Fit ARIMA(p, d, q) per key for later use: ``(enterpriseid, userid, <coefficients>, status, long_ar)``.

    The rows hold all that :func:`forecast_from_models` needs. A degenerate series gives a mean
    model whose ``status`` says why.
    """
    p, d, q = order

    def run(batches):
        for pdf in _stretches(batches):
            fits = fit_many(_dense(pdf["slots"], size), p, d, q)
            yield pd.DataFrame({
                "enterpriseid": pdf["enterpriseid"], "userid": pdf["userid"], "intercept": [f.intercept for f in fits],
                "ar": [f.ar for f in fits], "ma": [f.ma for f in fits], "sigma2": [f.sigma2 for f in fits],
                "status": [f.status for f in fits], "long_ar": [f.long_ar for f in fits]})

    return _spread(active.select(*KEY_COLS, "slots")).mapInPandas(run, StructType([*KEY_FIELDS, *FIT_FIELDS, LONG_AR]))


def forecast_from_models(active: DataFrame, models: DataFrame, size: int, order: tuple[int, int, int] = (100, 0, 1),
                         horizon: int = 200) -> DataFrame:
    """Continue every key's series with its stored model, without fitting.

    ``active`` is as for :func:`fit_forecast_arima`, ``models`` comes from :func:`fit_arima_models`
    with the same ``order``. A key's model first runs over its series, which may be newer than the
    one it was fitted on, to find the errors that the forecast goes on from. Output
    ``(enterpriseid, userid, has_fit, status, forecast, key_mean)``; a key without a model gets
    its mean as forecast and the status 'no_fit'.
    """
    d = order[1]
    model = models.select(*KEY_COLS, F.struct(*[f.name for f in FIT_FIELDS], "long_ar").alias("model"))
    schema = StructType([*KEY_FIELDS, StructField("has_fit", BooleanType()), StructField("status", StringType()),
                         FORECAST, KEY_MEAN])

    def stored(row: dict, z: np.ndarray) -> ArimaFit:
        fit = ArimaFit(row["intercept"], *(np.array(row[c], dtype=float) for c in ("ar", "ma")), row["sigma2"],
                       row["status"], np.zeros(0), np.array(row["long_ar"], dtype=float))
        fit.residuals = innovations(z, fit)
        return fit

    def run(batches):
        for pdf in _stretches(batches):
            x = _dense(pdf["slots"], size)
            known = pdf["model"].notna().to_numpy()
            paths, statuses = np.repeat(x.mean(axis=1)[:, None], horizon, axis=1), np.full(len(x), "no_fit", dtype=object)
            if known.any():
                fits = [stored(m, np.diff(row, n=d) if d else row) for m, row in zip(pdf["model"][known], x[known])]
                paths[known], statuses[known] = forecast_many(x[known], fits, d, horizon)
            yield pd.DataFrame({"enterpriseid": pdf["enterpriseid"], "userid": pdf["userid"], "has_fit": known,
                                "status": statuses, "forecast": list(paths), "key_mean": x.mean(axis=1)})

    joined = active.select(*KEY_COLS, "slots").join(model, KEY_COLS, "left")
    return _spread(joined).mapInPandas(run, schema)


def default_threshold() -> Column:
    """Per-key threshold ``min(0.5, 2 * key_mean)``: activity is sparse, so a fixed 0.5 picks
    almost nothing while twice the user's own rate picks their above-usual slots."""
    return F.least(F.lit(0.5), 2 * F.col("key_mean"))


def picked_steps(forecast: Column, threshold: Column) -> Column:
    """Steps whose forecast is a number strictly above the threshold (NaN and null excluded)."""
    idx = F.sequence(F.lit(0), F.size(forecast) - 1)
    return F.filter(idx, lambda s: F.element_at(forecast, s + 1).isNotNull()
                    & ~F.isnan(F.element_at(forecast, s + 1)) & (F.element_at(forecast, s + 1) > threshold))


def step_time(as_of: datetime, step: Column, step_minutes: int = 15) -> Column:
    return F.timestamp_micros(F.lit(int(as_of.timestamp()) * 1_000_000) + step.cast("long") * (step_minutes * 60_000_000))


def active_times(forecasts: DataFrame, as_of: datetime, threshold: Column | float,
                 step_minutes: int = 15) -> DataFrame:
    """One row per kept (key, step): ``(enterpriseid, userid, step, time, forecast)``."""
    thr = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    kept = forecasts.select(*KEY_COLS, "forecast", F.explode(picked_steps(F.col("forecast"), thr)).alias("step"))
    return kept.select(*KEY_COLS, F.col("step").cast("int"), step_time(as_of, F.col("step"), step_minutes).alias("time"),
                       F.element_at("forecast", F.col("step") + 1).alias("forecast"))


def next_times_text(forecast: Column, threshold: Column, as_of: datetime, step_minutes: int = 15) -> Column:
    """Kept times as ascending, comma-separated ``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` text ('' if none).

    Steps are distinct and ascending by construction, so their times are too.
    """
    steps = picked_steps(forecast, threshold)
    texts = F.transform(steps, lambda s: utc_millis_text(step_time(as_of, s, step_minutes)))
    return F.array_join(texts, ",")
