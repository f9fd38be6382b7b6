"""Activity log jobs: cleaning, validation, tenant analytics and cell-store conversions.

Every job is ``job(spark, root, ...)`` and reads its tables from folder ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, StructField, StructType, TimestampType

from habitcast.functions.keys import split_tenant_key, tenant_key
from habitcast.functions.times import parse_activity_time, utc_day, utc_hour, utc_slot_of_day, utc_weekday
from habitcast.operators.aggregates import count_by
from habitcast.operators.cleaning import activity_observations, distinct_rows, load_observations, validate_activity
from habitcast.plans.sql_fragments import OBSERVATIONS_CTE, cells_to_rows_sql, decode, parse_time
from habitcast.session import Stage, ensure_utc
from habitcast.sources.cells import cell_version_audit, cells_to_rows, decode_utf8
from habitcast.sources.changelog import ChangeLog
from habitcast.sources.sinks import write_table
from habitcast.sources.snapshots import DailyTable
from habitcast.sources.tables import read_input

ACTIVITY_FIELDS = ["enterpriseid", "userid", "created_at"]
SESSION_GAP_SECONDS = 1800


def _user_times(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_input(spark, root, "user_times")


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return activity_observations(_user_times(spark, root))


# ---------------------------------------------------------------------------------------------
# Cleaning and validation


def dedupe_user_times(spark: SparkSession, root: str) -> DataFrame:
    """The activity log without re-delivered copies: one row per stored row key."""
    return distinct_rows(_user_times(spark, root))


def parse_activity_times(spark: SparkSession, root: str) -> DataFrame:
    """Each stored activity's time text and the UTC instant it denotes (null if malformed)."""
    rows = _user_times(spark, root).select("row_key", "created_at")
    return distinct_rows(rows).select("row_key", "created_at", parse_activity_time("created_at").alias("ts"))


def load_observations_table(spark: SparkSession, root: str) -> DataFrame:
    """Observations ``(timestamp, key, activity)`` of the whole log."""
    return load_observations(_user_times(spark, root))


DAILY_SCHEMA = StructType([
    StructField("row_key", StringType()), StructField("enterpriseid", StringType()), StructField("userid", StringType()),
    StructField("ts", TimestampType()), StructField("day", DateType())])


def daily_activity(spark: SparkSession, path: str) -> DailyTable:
    """The activity table with typed times at ``path``, partitioned by UTC day."""
    return DailyTable(spark, path, DAILY_SCHEMA)


def load_activity_by_day(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Load activity into the daily table at ``target`` and return all its rows.

    Kept is what :func:`~habitcast.operators.cleaning.activity_observations` keeps, whatever its
    age. A load rewrites only the days it brings rows for. Loads can be repeated, split or arrive in
    any order, and one that stopped halfway is simply run again. Forecast jobs read the table with
    their ``daily`` parameter.
    """
    table = daily_activity(spark, target or Stage(spark, "daily_activity").root + "/table")
    table.merge(_observations(spark, root).select(
        "row_key", "enterpriseid", "userid", F.col("timestamp").alias("ts"), utc_day(F.col("timestamp")).alias("day")))
    return table.read()


def tenant_user_keys(spark: SparkSession, root: str) -> DataFrame:
    """Tenant-scoped user keys of every distinct (enterpriseid, userid), split back again."""
    pairs = _user_times(spark, root).select("enterpriseid", "userid").distinct()
    keyed = pairs.withColumn("user_key", tenant_key("enterpriseid", "userid"))
    tenant, user = split_tenant_key("user_key")
    return keyed.select("enterpriseid", "userid", "user_key", tenant.alias("split_enterpriseid"),
                        user.alias("split_userid"))


def quarantine_user_times(spark: SparkSession, root: str, valid_sink: str | None = "validated_user_times",
                          quarantine_sink: str | None = "quarantined_user_times") -> DataFrame:
    """Validate stored activity rows; write good rows and bad rows (with the first broken rule).

    Both tables are overwritten from one staged validation pass. Returns the quarantined rows.
    """
    checked = validate_activity(_user_times(spark, root), read_input(spark, root, "enterprises"))
    checked = Stage(spark, "quarantine").put(checked, "checked")
    bad = checked.where(F.col("reason").isNotNull())
    if valid_sink:
        write_table(checked.where(F.col("reason").isNull()).drop("reason"), valid_sink, "overwrite")
    if quarantine_sink:
        write_table(bad, quarantine_sink, "overwrite")
    return bad.select("row_key", "reason")


def orphan_tenant_activity(spark: SparkSession, root: str) -> DataFrame:
    """Stored activity whose tenant id matches no tenant exactly (case and spaces matter)."""
    rows = distinct_rows(_user_times(spark, root).where(F.col("enterpriseid").isNotNull()))
    tenants = read_input(spark, root, "enterprises").select(F.col("id").alias("enterpriseid"))
    return rows.join(tenants, "enterpriseid", "left_anti").select("row_key", *ACTIVITY_FIELDS)


def count_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows and distinct first-column values of every input table."""
    tables = [("enterprises", "id"), ("user_times", "row_key"), ("product_page_views", "row_key"),
              ("view_cells", "row_key"), ("activity_cells", "row_key")]
    parts = [
        read_input(spark, root, name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("n_rows"), F.count_distinct(key).alias("n_keys"))
        for name, key in tables
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def count_repeated_records(spark: SparkSession, root: str) -> DataFrame:
    """How often each whole activity record occurs (nulls compare equal)."""
    return count_by(_user_times(spark, root).select("row_key", *ACTIVITY_FIELDS))


# ---------------------------------------------------------------------------------------------
# Tenant analytics


def tenant_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per tenant, known or not: name, activity rows, users, first and last parsed activity."""
    rows = distinct_rows(_user_times(spark, root).where(F.col("enterpriseid").isNotNull()))
    per_tenant = rows.groupBy("enterpriseid").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("userid").alias("n_users"),
        F.min(parse_activity_time("created_at")).alias("first_ts"),
        F.max(parse_activity_time("created_at")).alias("last_ts"),
    )
    tenants = read_input(spark, root, "enterprises").select(
        F.col("id").alias("enterpriseid"), "name", F.lit(True).alias("known"))
    joined = tenants.join(per_tenant, "enterpriseid", "full")
    return joined.select(
        "enterpriseid", "name", F.coalesce("known", F.lit(False)).alias("known"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        "first_ts", "last_ts",
    )


def tenant_daily_active_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct active users and events per tenant and UTC day."""
    obs = _observations(spark, root)
    return obs.groupBy("enterpriseid", utc_day(F.col("timestamp")).alias("day")).agg(
        F.count_distinct("userid").alias("n_users"), F.count("*").alias("n_events"))


def approx_tenant_daily_active_users(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct active users per tenant and UTC day.

    Fixed-size sketches are merged across partitions, so a huge tenant costs no more shuffle
    than a small one; re-delivered rows cannot raise the estimate.
    """
    obs = _user_times(spark, root).select(
        "enterpriseid", "userid", tenant_key("enterpriseid", "userid").alias("key"),
        parse_activity_time("created_at").alias("timestamp"),
    ).where(F.col("key").isNotNull() & F.col("timestamp").isNotNull())
    return obs.groupBy("enterpriseid", utc_day(F.col("timestamp")).alias("day")).agg(
        F.approx_count_distinct("userid", rsd).alias("approx_users"))


def weekly_activity_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Events and users per tenant, UTC weekday (1 = Monday) and UTC hour."""
    obs = _observations(spark, root)
    return obs.groupBy(
        "enterpriseid", utc_weekday(F.col("timestamp")).alias("weekday"), utc_hour(F.col("timestamp")).alias("hour")
    ).agg(F.count("*").alias("n_events"), F.count_distinct("userid").alias("n_users"))


def user_time_of_day_profile(spark: SparkSession, root: str, step_seconds: int = 900) -> DataFrame:
    """Per tenant user: activity count and share in each 15-minute slot of the UTC day."""
    obs = _observations(spark, root)
    counts = obs.groupBy("enterpriseid", "userid", utc_slot_of_day(F.col("timestamp"), step_seconds).alias("slot_of_day")
                         ).agg(F.count("*").alias("n"))
    # at most 96 rows per user: the window's groups are bounded by the day's slot count
    total = F.sum("n").over(Window.partitionBy("enterpriseid", "userid"))
    return counts.select("enterpriseid", "userid", "slot_of_day", "n", (F.col("n") / total).alias("share"))


def top_active_users(spark: SparkSession, root: str, k: int = 20, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` most active users of each tenant with their share of the tenant's rows.

    A tenant can hold a third of all users, so ranking is done in two rounds: first within
    (tenant, hash bucket of the user) groups, then over the at most ``k * salt_buckets``
    survivors of each tenant. Ties go to the smaller user id.
    """
    rows = distinct_rows(_user_times(spark, root).select("row_key", "enterpriseid", "userid").where(
        F.col("enterpriseid").isNotNull() & F.col("userid").isNotNull()))
    per_user = rows.groupBy("enterpriseid", "userid").agg(F.count("*").alias("n_rows"))
    per_tenant = per_user.groupBy("enterpriseid").agg(F.sum("n_rows").alias("tenant_rows"))
    order = [F.desc("n_rows"), F.asc("userid")]
    salted = per_user.withColumn("_salt", F.pmod(F.xxhash64("userid"), F.lit(salt_buckets)))
    first = salted.withColumn("_r", F.row_number().over(Window.partitionBy("enterpriseid", "_salt").orderBy(*order))
                              ).where(F.col("_r") <= k)
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("enterpriseid").orderBy(*order))
                              ).where(F.col("rank") <= k)
    return ranked.join(per_tenant, "enterpriseid").select(
        "enterpriseid", F.col("rank").cast("int"), "userid", "n_rows",
        (F.col("n_rows") / F.col("tenant_rows")).alias("share"))


def user_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Split each tenant user's activity into sessions separated by more than ``gap_seconds``.

    A single account can hold a tenth of all rows, so sessions are first cut inside
    (user, UTC hour) pieces, each sorted by its own task, and the per-hour pieces (a few rows per
    user and hour) are then chained across hour boundaries: a piece continues the previous one
    when the silence between them is at most ``gap_seconds``.
    """
    obs = _observations(spark, root).select("enterpriseid", "userid", "row_key", "timestamp")
    secs = F.unix_seconds("timestamp")
    piece = obs.withColumn("_t", secs).withColumn("_hour", F.floor(F.col("_t") / 3600))
    w = Window.partitionBy("enterpriseid", "userid", "_hour").orderBy("_t")
    cut = piece.withColumn(
        "_new", F.coalesce((F.col("_t") - F.lag("_t").over(w) > gap_seconds).cast("int"), F.lit(1))
    ).withColumn("_local", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = cut.groupBy("enterpriseid", "userid", "_hour", "_local").agg(
        F.min("_t").alias("_start"), F.max("_t").alias("_end"),
        F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
        F.count("*").alias("n_events"))
    wu = Window.partitionBy("enterpriseid", "userid").orderBy("_start", "_hour", "_local")
    chained = pieces.withColumn(
        "_new", F.coalesce((F.col("_start") - F.max("_end").over(wu.rowsBetween(Window.unboundedPreceding, -1))
                            > gap_seconds).cast("int"), F.lit(1))
    ).withColumn("session_no", F.sum("_new").over(wu.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))
    return chained.groupBy("enterpriseid", "userid", "session_no").agg(
        F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
        F.sum("n_events").cast("long").alias("n_events"))


# ---------------------------------------------------------------------------------------------
# Cell store


def _activity_cells(spark: SparkSession, root: str) -> DataFrame:
    ensure_utc(spark)
    return read_input(spark, root, "activity_cells")


def activity_cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flat activity rows ``(row_key, enterpriseid, userid, created_at)`` from 'info' cells."""
    return cells_to_rows(_activity_cells(spark, root), ACTIVITY_FIELDS)


def activity_cell_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per (family, qualifier) of the activity cells: cells, stale versions, gaps, bad text."""
    return cell_version_audit(_activity_cells(spark, root))


def _created_at_cells(cells: DataFrame) -> DataFrame:
    """Per row key, the current 'created_at' cell: its write time and parsed activity time."""
    current = cells.where((F.col("family") == "info") & (F.col("qualifier") == "created_at")).groupBy(
        "row_key").agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
    return current.select("row_key", "version", parse_activity_time(decode_utf8(F.col("value"))).alias("ts"))


def activity_lateness(spark: SparkSession, root: str, min_delay_seconds: int = 3600) -> DataFrame:
    """Activity rows stored more than ``min_delay_seconds`` after they happened."""
    current = _created_at_cells(_activity_cells(spark, root)).where(F.col("ts").isNotNull())
    delay_ms = F.col("version") - F.unix_millis("ts")
    return current.where(delay_ms > min_delay_seconds * 1000).select(
        "row_key", "ts", F.timestamp_millis("version").alias("arrived"),
        F.floor(delay_ms / 1000).cast("long").alias("delay_s"))


def approx_lateness_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile of arrival delay (seconds) per tenant.

    ``percentile_approx`` keeps a bounded summary per tenant and group partition, merged after
    the shuffle; its rank error is at most ``n / accuracy``.
    """
    cells = _activity_cells(spark, root)
    picked = cells.where((F.col("family") == "info") & F.col("qualifier").isin(*ACTIVITY_FIELDS))
    rows = picked.groupBy("row_key").agg(
        F.max_by("value", F.when(F.col("qualifier") == "enterpriseid", F.col("version"))).alias("_tenant"),
        F.max_by("value", F.when(F.col("qualifier") == "created_at", F.col("version"))).alias("_created"),
        F.max(F.when(F.col("qualifier") == "created_at", F.col("version"))).alias("_version"),
    )
    delays = rows.select(
        decode_utf8(F.col("_tenant")).alias("enterpriseid"),
        (F.col("_version") / 1000.0
         - F.unix_micros(parse_activity_time(decode_utf8(F.col("_created")))) / 1_000_000.0).alias("delay_s"),
    ).where(F.col("delay_s").isNotNull() & F.col("enterpriseid").isNotNull())
    q = F.percentile_approx("delay_s", [0.5, 0.95, 0.99], accuracy)
    return delays.groupBy("enterpriseid").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "enterpriseid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"), F.col("_q")[2].alias("p99"))


def _field_versions(cells: DataFrame) -> DataFrame:
    """Per row key: each 'info' field's newest value and version, and the newest version of any 'info' cell."""
    picked = cells.where(F.col("family") == "info")
    aggs = [F.max("version").alias("version_ms")]
    for q in ACTIVITY_FIELDS:
        v = F.when(F.col("qualifier") == q, F.col("version"))
        aggs += [F.max_by("value", v).alias(f"{q}_value"), F.max(v).alias(f"{q}_version")]
    return picked.groupBy("row_key").agg(*aggs)


def merge_field_versions(target: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merge a batch's per-field versions into a target of the same layout, newest winning.

    Each field is resolved on its own: an older version never replaces a newer one, and merging
    the same batch twice changes nothing. Equal versions keep the larger value, so the result is
    the same whatever the order of batches.
    """
    both = batch if target is None else target.unionByName(batch)
    aggs = [F.max("version_ms").alias("version_ms")]
    for q in ACTIVITY_FIELDS:
        order = F.struct(F.col(f"{q}_version"), F.col(f"{q}_value"))
        aggs += [F.max_by(f"{q}_value", F.when(F.col(f"{q}_version").isNotNull(), order)).alias(f"{q}_value"),
                 F.max(f"{q}_version").alias(f"{q}_version")]
    return both.groupBy("row_key").agg(*aggs)


def field_versions_to_rows(merged: DataFrame) -> DataFrame:
    """The visible activity rows of a merged target, with ``version_ms`` of the newest 'info' cell."""
    return merged.select(
        "row_key", *[decode_utf8(F.col(f"{q}_value")).alias(q) for q in ACTIVITY_FIELDS], "version_ms")


def _merged(log: DataFrame) -> DataFrame:
    return merge_field_versions(None, log.drop("batch_id"))


def upsert_activity_cells(spark: SparkSession, target: str, cells: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Merge a batch of activity cells into the flat activity table kept at ``target``.

    The batch's per-field newest versions are appended to the table's change log (the same
    ``batch_id`` written twice replaces itself); reading resolves every field to its newest
    version over all batches. Returns the visible rows
    ``(row_key, enterpriseid, userid, created_at, version_ms)``.
    """
    log = ChangeLog(spark, target, _merged)
    if batch_id is None:
        batch_id = log.next_batch_id()
    log.write_batch(_field_versions(cells), batch_id)
    return read_activity_table(spark, target)


def read_activity_table(spark: SparkSession, target: str) -> DataFrame:
    """The current rows of a flat activity table maintained by :func:`upsert_activity_cells`."""
    layout = ["row_key string", "version_ms long", *[f"{q}_value binary, {q}_version long" for q in ACTIVITY_FIELDS]]
    return field_versions_to_rows(ChangeLog(spark, target, _merged).rows(", ".join(layout)))


def upsert_activity_rows_from_cells(spark: SparkSession, root: str, target: str | None = None,
                                    batches: int = 1) -> DataFrame:
    """Merge the cell store's activity into a flat table keyed by row key, newest cell winning.

    ``batches`` splits the cells by hash into that many merges, as arriving batches would be;
    the final table does not depend on the split, the order or repeats.
    """
    cells = _activity_cells(spark, root)
    if target is None:
        target = Stage(spark, "activity_rows").root + "/table"
    result = None
    for b in range(batches):
        part = cells if batches == 1 else cells.where(
            F.pmod(F.xxhash64("row_key", "qualifier", "version"), F.lit(batches)) == b)
        result = upsert_activity_cells(spark, target, part, batch_id=b)
    return result


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name) for the jobs whose answer is fixed

DEDUPE_USER_TIMES_SQL = "SELECT DISTINCT row_key, enterpriseid, userid, created_at FROM user_times"

PARSE_ACTIVITY_TIMES_SQL = (
    f"SELECT DISTINCT row_key, created_at, {parse_time('created_at')} AS ts FROM user_times")

LOAD_OBSERVATIONS_SQL = (
    f"WITH {OBSERVATIONS_CTE} SELECT ts AS \"timestamp\", enterpriseid || '::' || userid AS key, "
    "1.0::DOUBLE AS activity FROM obs")

TENANT_USER_KEYS_SQL = (
    "WITH k AS (SELECT DISTINCT enterpriseid, userid, CASE WHEN strpos(enterpriseid, ':') = 0 "
    "THEN enterpriseid || '::' || userid END AS user_key FROM user_times) "
    "SELECT enterpriseid, userid, user_key, substr(user_key, 1, strpos(user_key, '::') - 1) AS split_enterpriseid, "
    "substr(user_key, strpos(user_key, '::') + 2) AS split_userid FROM k")

QUARANTINE_USER_TIMES_SQL = (
    f"WITH r AS (SELECT DISTINCT *, {parse_time('created_at')} AS ts FROM user_times) "
    "SELECT * FROM (SELECT row_key, CASE WHEN enterpriseid IS NULL THEN 'null_tenant' "
    "WHEN strpos(enterpriseid, ':') > 0 THEN 'bad_tenant' "
    "WHEN enterpriseid NOT IN (SELECT id FROM enterprises) THEN 'unknown_tenant' "
    "WHEN userid IS NULL OR userid = '' THEN 'null_user' "
    "WHEN ts IS NULL THEN 'bad_time' "
    "WHEN ts < TIMESTAMP '2026-01-01 00:00:00' OR ts > TIMESTAMP '2026-12-31 23:59:59' THEN 'out_of_range' END "
    "AS reason FROM r) WHERE reason IS NOT NULL")

ORPHAN_TENANT_ACTIVITY_SQL = (
    "SELECT DISTINCT row_key, enterpriseid, userid, created_at FROM user_times u "
    "WHERE enterpriseid IS NOT NULL AND NOT EXISTS (SELECT 1 FROM enterprises e WHERE e.id = u.enterpriseid)")

COUNT_TABLE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, count(*) AS n_rows, count(DISTINCT {k}) AS n_keys FROM {t}"
    for t, k in [("enterprises", "id"), ("user_times", "row_key"), ("product_page_views", "row_key"),
                 ("view_cells", "row_key"), ("activity_cells", "row_key")])

COUNT_REPEATED_RECORDS_SQL = (
    "SELECT row_key, enterpriseid, userid, created_at, count(*) AS n FROM user_times "
    "GROUP BY row_key, enterpriseid, userid, created_at")

TENANT_ACTIVITY_SUMMARY_SQL = (
    "WITH r AS (SELECT DISTINCT row_key, enterpriseid, userid, created_at FROM user_times "
    "WHERE enterpriseid IS NOT NULL), "
    f"a AS (SELECT enterpriseid, count(*) AS n_rows, count(DISTINCT userid) AS n_users, "
    f"min({parse_time('created_at')}) AS first_ts, max({parse_time('created_at')}) AS last_ts "
    "FROM r GROUP BY enterpriseid) "
    "SELECT coalesce(e.id, a.enterpriseid) AS enterpriseid, e.name, e.id IS NOT NULL AS known, "
    "coalesce(a.n_rows, 0) AS n_rows, coalesce(a.n_users, 0) AS n_users, a.first_ts, a.last_ts "
    "FROM enterprises e FULL JOIN a ON e.id = a.enterpriseid")

TENANT_DAILY_ACTIVE_USERS_SQL = (
    f"WITH {OBSERVATIONS_CTE} SELECT enterpriseid, CAST(ts AS DATE) AS day, count(DISTINCT userid) AS n_users, "
    "count(*) AS n_events FROM obs GROUP BY enterpriseid, day")

WEEKLY_ACTIVITY_HEATMAP_SQL = (
    f"WITH {OBSERVATIONS_CTE} SELECT enterpriseid, CAST(isodow(ts) AS INTEGER) AS weekday, "
    "CAST(hour(ts) AS INTEGER) AS hour, count(*) AS n_events, count(DISTINCT userid) AS n_users "
    "FROM obs GROUP BY ALL")

USER_TIME_OF_DAY_PROFILE_SQL = (
    f"WITH {OBSERVATIONS_CTE}, c AS (SELECT enterpriseid, userid, "
    "CAST((hour(ts) * 3600 + minute(ts) * 60 + second(ts)) // 900 AS INTEGER) AS slot_of_day, count(*) AS n "
    "FROM obs GROUP BY ALL) SELECT enterpriseid, userid, slot_of_day, n, "
    "n / sum(n) OVER (PARTITION BY enterpriseid, userid) AS share FROM c")

TOP_ACTIVE_USERS_SQL = (
    "WITH r AS (SELECT DISTINCT row_key, enterpriseid, userid FROM user_times "
    "WHERE enterpriseid IS NOT NULL AND userid IS NOT NULL), "
    "u AS (SELECT enterpriseid, userid, count(*) AS n_rows FROM r GROUP BY ALL), "
    "t AS (SELECT *, row_number() OVER (PARTITION BY enterpriseid ORDER BY n_rows DESC, userid) AS rank, "
    "sum(n_rows) OVER (PARTITION BY enterpriseid) AS tot FROM u) "
    "SELECT enterpriseid, CAST(rank AS INTEGER) AS rank, userid, n_rows, n_rows / tot AS share FROM t WHERE rank <= 20")

USER_SESSIONS_SQL = (
    f"WITH {OBSERVATIONS_CTE}, s AS (SELECT *, CASE WHEN lag(ts) OVER w IS NULL "
    "OR epoch(ts) - epoch(lag(ts) OVER w) > 1800 THEN 1 ELSE 0 END AS new FROM obs "
    "WINDOW w AS (PARTITION BY enterpriseid, userid ORDER BY ts, row_key)), "
    "n AS (SELECT *, sum(new) OVER (PARTITION BY enterpriseid, userid ORDER BY ts, row_key "
    "ROWS UNBOUNDED PRECEDING) AS session_no FROM s) "
    "SELECT enterpriseid, userid, CAST(session_no AS INTEGER) AS session_no, min(ts) AS start_ts, "
    "max(ts) AS end_ts, count(*) AS n_events FROM n GROUP BY ALL")

ACTIVITY_CELLS_TO_ROWS_SQL = cells_to_rows_sql("activity_cells", ACTIVITY_FIELDS)

UPSERT_ACTIVITY_ROWS_FROM_CELLS_SQL = (
    f"WITH r AS ({ACTIVITY_CELLS_TO_ROWS_SQL}), m AS (SELECT row_key, max(version) AS version_ms "
    "FROM activity_cells WHERE family = 'info' GROUP BY row_key) SELECT r.*, m.version_ms FROM r JOIN m USING (row_key)")

CELL_VERSION_AUDIT_SQL = (
    "WITH c AS (SELECT row_key, family, qualifier, count(*) AS nv, arg_max(value, version) AS value "
    "FROM activity_cells GROUP BY ALL), k AS (SELECT count(DISTINCT row_key) AS n FROM activity_cells) "
    "SELECT family, qualifier, count(*) AS n_cells, CAST(sum(nv - 1) AS BIGINT) AS n_stale, "
    "(SELECT n FROM k) - count(*) AS n_rows_missing, "
    "count(*) FILTER (WHERE try(decode(value)) IS NULL) AS n_invalid_utf8 FROM c GROUP BY family, qualifier")

ACTIVITY_LATENESS_SQL = (
    "WITH c AS (SELECT row_key, max(version) AS version, arg_max(value, version) AS value FROM activity_cells "
    "WHERE family = 'info' AND qualifier = 'created_at' GROUP BY row_key), "
    f"p AS (SELECT row_key, version, {parse_time(decode('value'))} AS ts FROM c) "
    "SELECT row_key, ts, make_timestamp(version * 1000) AS arrived, "
    "CAST(floor((version - epoch_ms(ts)) / 1000) AS BIGINT) AS delay_s FROM p "
    "WHERE ts IS NOT NULL AND version - epoch_ms(ts) > 3600000")

LOAD_ACTIVITY_BY_DAY_SQL = (
    f"WITH {OBSERVATIONS_CTE} SELECT row_key, enterpriseid, userid, ts, CAST(ts AS DATE) AS day FROM obs")
