"""Structured Streaming jobs over arriving activity, view and cell files.

Every job reads a file source as a stream, keeps its state in a checkpoint folder, and maintains
a result table; run with ``trigger(availableNow=True)`` it processes everything that has
arrived and stops, and run again it resumes from its checkpoint. Results that are updated in
place go to a :class:`~habitcast.sources.changelog.ChangeLog` written per micro-batch (a replayed
micro-batch rewrites its own folder, so nothing is counted twice); append-only results go to
Spark's file sink, which commits each micro-batch exactly once.

The ``(spark, root)`` wrappers read the table files under ``root`` and keep checkpoints and
result tables under the shared checkpoint folder, in a place derived from the job and ``root``,
so a stopped run is resumed by the next one.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from habitcast.functions.keys import content_row_key, tenant_key
from habitcast.functions.times import parse_activity_time, utc_day
from habitcast.operators import forecast as fc
from habitcast.operators.series import Grid, KEY_COLS, active_slots, time_grid
from habitcast.plans.activity import ACTIVITY_FIELDS, read_activity_table, upsert_activity_cells
from habitcast.plans.forecasts import AS_OF, HORIZON, ORDER
from habitcast.session import ensure_utc, scratch_path
from habitcast.sources.cells import CELL_KEY
from habitcast.sources.changelog import ChangeLog, newest, total

STATE_LAYOUT = "v4"  # part of the default state folders; bump when a job's state layout changes


# ---------------------------------------------------------------------------------------------
# Plumbing


def table_files(root: str, name: str) -> str:
    """A file-source path for table ``name`` under ``root`` (a folder of files, or one file)."""
    return f"{root.rstrip('/')}/{name}.parque[t]"


def job_folder(spark: SparkSession, job: str, source: str) -> str:
    digest = hashlib.sha1(f"{STATE_LAYOUT}|{source}".encode()).hexdigest()[:16]
    return scratch_path(spark, "habitcast-streams", f"{job}-{digest}")


def read_stream(spark: SparkSession, source: str, like: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files arriving at ``source`` as a stream; the schema comes from ``like`` (or the
    files already present), never inferred per micro-batch."""
    schema = spark.read.parquet(like or source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


OPENING_BATCH = -1  # comes before every micro-batch: what a table starts with


def _observations(stream: DataFrame) -> DataFrame:
    """Streaming observations: parsed time, valid tenant user key (not yet de-duplicated)."""
    return stream.select(
        "row_key", "enterpriseid", "userid",
        parse_activity_time("created_at").alias("timestamp"),
        tenant_key("enterpriseid", "userid").alias("_key"),
    ).where(F.col("_key").isNotNull() & F.col("timestamp").isNotNull()).drop("_key")


# ---------------------------------------------------------------------------------------------
# Counting and de-duplication


def run_product_view_counts(spark: SparkSession, source: str, folder: str,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running views per product; a row key counts once however late its copy arrives.

    De-duplication keeps every seen row key in the state store (the promise is "whatever the
    gap"); the count per product is an update-mode aggregation whose changed rows are logged
    per micro-batch.
    """
    views = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    counts = (views.select("row_key", "productid").where(F.col("productid").isNotNull())
              .dropDuplicates(["row_key"]).groupBy("productid").agg(F.count("*").alias("n_views")))
    log = ChangeLog(spark, folder + "/table", newest(["productid"]))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(log.write_batch), folder + "/checkpoint")
    return log.rows("productid string, n_views long")


def stream_product_view_counts(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "product_page_views")
    return run_product_view_counts(spark, source, job_folder(spark, "product_view_counts", source))


KEPT_VIEWS = "row_key string, productid string, batch_id int, early boolean, day date"


def run_daily_view_counts(spark: SparkSession, source: str, folder: str, delay: str = "2 days",
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Views per product and UTC day; state is bounded, yet late views and late copies count rightly.

    The watermark runs on the time of arrival, so no clock can move it. The state store knows the
    row keys that arrived within ``delay`` and then drops them. Counted row keys are also kept in
    files by day. Only for views of days that ``delay`` has passed are that day's files read, to
    tell a late view, which corrects the day's count, from a late copy. Views dated later than they
    arrived (``early``) are always looked up, as their copies may come when their day is current.
    """
    ensure_utc(spark)
    views = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    fresh = (views.select("row_key", "productid", utc_day(F.col("viewed_at")).alias("day"), F.current_timestamp().alias("arrived"))
             .where(F.col("productid").isNotNull() & F.col("day").isNotNull())
             .withWatermark("arrived", delay).dropDuplicatesWithinWatermark(["row_key"]))
    kept = ChangeLog(spark, folder + "/views")
    counts = ChangeLog(spark, folder + "/table", total(["productid", "day"], "n_views"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("early", F.col("day") > utc_day(F.col("arrived")))
        passed = F.col("day") <= utc_day(F.col("arrived") - F.expr(f"interval {delay}"))
        if kept.exists():
            days = [r["day"] for r in batch.where(passed).select("day").distinct().collect()]
            known = spark.read.schema(KEPT_VIEWS).option("basePath", kept.path).parquet(kept.path).where(
                (F.col("batch_id") < batch_id) & (F.col("early") | F.col("day").isin(days)))
            batch = batch.join(known.select("row_key", "day"), ["row_key", "day"], "left_anti")
        kept.write_batch(batch.select("row_key", "productid", "early", "day"), batch_id, ["early", "day"])
        new = spark.read.schema(KEPT_VIEWS).option("basePath", kept.path).parquet(kept.path).where(F.col("batch_id") == batch_id)
        counts.write_batch(new.groupBy("productid", "day").agg(F.count("*").alias("n_views")), batch_id)

    run_to_end(fresh.writeStream.outputMode("append").foreachBatch(write), folder + "/checkpoint")
    return counts.rows("productid string, day date, n_views long")


def stream_product_view_counts_windowed(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "product_view_log")
    return run_daily_view_counts(spark, source, job_folder(spark, "daily_view_counts", source))


def run_dedupe(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Forward each row key once, at its first arrival, to an append-only file sink."""
    rows = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    unique = rows.select("row_key", *ACTIVITY_FIELDS).dropDuplicates(["row_key"])
    target = folder + "/table"
    run_to_end(unique.writeStream.format("parquet").option("path", target).outputMode("append"),
               folder + "/checkpoint")
    return spark.read.parquet(target)


def stream_dedupe_user_times(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "user_times")
    return run_dedupe(spark, source, job_folder(spark, "dedupe_user_times", source))


def load_user_times_incremental(spark: SparkSession, root: str, target_folder: str | None = None,
                                files_per_run: int = 1) -> DataFrame:
    """Load newly arrived activity files into the de-duplicated activity table.

    Files are taken in arrival order, ``files_per_run`` per micro-batch; the checkpoint records
    which files are loaded and which row keys the table holds, so a stopped load resumes without
    losing or repeating rows.
    """
    source = table_files(root, "user_times")
    folder = target_folder or job_folder(spark, "load_user_times", source)
    return run_dedupe(spark, source, folder, max_files_per_trigger=files_per_run)


def run_first_seen_users(spark: SparkSession, source: str, folder: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Earliest activity time and distinct events per tenant user; late rows move it earlier."""
    ensure_utc(spark)
    obs = _observations(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    first = obs.dropDuplicates(["row_key"]).groupBy(*KEY_COLS).agg(
        F.min("timestamp").alias("first_ts"), F.count("*").alias("n_events"))
    log = ChangeLog(spark, folder + "/table", newest(KEY_COLS))
    run_to_end(first.writeStream.outputMode("update").foreachBatch(log.write_batch), folder + "/checkpoint")
    return log.rows("enterpriseid string, userid string, first_ts timestamp, n_events long")


def stream_first_seen_users(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "user_times")
    return run_first_seen_users(spark, source, job_folder(spark, "first_seen_users", source))


def run_tenant_hourly_activity(spark: SparkSession, source: str, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Events and distinct users per tenant and UTC clock hour of the event, never dropping late rows.

    Each micro-batch logs its per (tenant, hour, user) event counts; the table sums them, so a
    late row lands in its own hour whatever its age. Row keys are de-duplicated in the state store.
    """
    ensure_utc(spark)
    obs = _observations(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)).dropDuplicates(["row_key"])
    log = ChangeLog(spark, folder + "/table", total(["enterpriseid", "window_start", "userid"], "n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        hourly = batch.groupBy("enterpriseid", F.date_trunc("hour", "timestamp").alias("window_start"), "userid").agg(
            F.count("*").alias("n"))
        log.write_batch(hourly, batch_id)

    run_to_end(obs.writeStream.outputMode("append").foreachBatch(write), folder + "/checkpoint")
    return log.rows("enterpriseid string, window_start timestamp, userid string, n long").groupBy("enterpriseid", "window_start").agg(
        F.sum("n").cast("long").alias("n_events"), F.count("*").alias("n_users"))


def stream_tenant_hourly_activity(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "user_times")
    return run_tenant_hourly_activity(spark, source, job_folder(spark, "tenant_hourly_activity", source))


def run_windowed_active_users(spark: SparkSession, source: str, folder: str, delay: str = "1 hour",
                              max_files_per_trigger: int | None = None) -> DataFrame:
    """Hourly activity per tenant, each window emitted once after the watermark passes it.

    With an event-time watermark of ``delay`` both the de-duplication and the window state are
    bounded: state older than the watermark is dropped, and so are rows arriving later than it.
    Distinct users are a HyperLogLog++ estimate (exact distinct counts are not available as a
    streaming aggregate). Windows still open when the input ends are not emitted.
    """
    ensure_utc(spark)
    obs = _observations(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    windowed = (obs.withWatermark("timestamp", delay).dropDuplicatesWithinWatermark(["row_key"])
                .groupBy("enterpriseid", F.window("timestamp", "1 hour"))
                .agg(F.count("*").alias("n_events"), F.approx_count_distinct("userid", 0.02).alias("n_users"))
                .select("enterpriseid", F.col("window.start").alias("window_start"), "n_events", "n_users"))
    target = folder + "/table"
    run_to_end(windowed.writeStream.format("parquet").option("path", target).outputMode("append"),
               folder + "/checkpoint")
    return spark.read.parquet(target)


def stream_windowed_active_users_watermark(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "user_times")
    return run_windowed_active_users(spark, source, job_folder(spark, "windowed_active_users", source))


def run_activity_slot_counts(spark: SparkSession, source: str, folder: str, grid: Grid,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Per tenant user and grid slot, distinct activities, maintained as activity arrives.

    Only rows inside the grid count, however late they arrive, so the grid itself bounds the
    state and no watermark is needed. Changed counts are logged per micro-batch (the serving
    table's upserts).
    """
    ensure_utc(spark)
    obs = _observations(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    inside = obs.where(grid.contains(F.col("timestamp")))
    counts = (inside.dropDuplicates(["row_key"])
              .groupBy(*KEY_COLS, grid.slot_of(F.col("timestamp")).alias("slot")).agg(F.count("*").alias("n")))
    log = ChangeLog(spark, folder + "/table", newest([*KEY_COLS, "slot"]))
    run_to_end(counts.writeStream.outputMode("update").foreachBatch(log.write_batch), folder + "/checkpoint")
    return log.rows("enterpriseid string, userid string, slot long, n long").select(*KEY_COLS, "slot", grid.slot_time(F.col("slot")).alias("slot_ts"), "n")


def stream_activity_slot_counts(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "user_times")
    grid = time_grid(AS_OF)
    return run_activity_slot_counts(spark, source, job_folder(spark, "activity_slot_counts", source), grid)


# ---------------------------------------------------------------------------------------------
# Cells


def run_latest_cells(spark: SparkSession, source: str, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Each cell's newest version, merged micro-batch by micro-batch (an older version never wins)."""
    cells = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    log = ChangeLog(spark, folder + "/table", newest(CELL_KEY, ["version"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        latest = batch.groupBy(*CELL_KEY).agg(F.max("version").alias("version"), F.max_by("value", "version").alias("value"))
        log.write_batch(latest, batch_id)

    run_to_end(cells.writeStream.foreachBatch(write), folder + "/checkpoint")
    return log.rows("row_key string, family string, qualifier string, version long, value binary").select(
        *CELL_KEY, "version", "value")


def stream_latest_cells(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "activity_cells")
    return run_latest_cells(spark, source, job_folder(spark, "latest_cells", source))


def run_cells_to_activity_rows(spark: SparkSession, source: str, folder: str,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Flat activity rows from streaming cells; each field follows its newest version seen."""
    cells = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    run_to_end(cells.writeStream.foreachBatch(lambda b, i: upsert_activity_cells(spark, folder + "/table", b, i)),
               folder + "/checkpoint")
    return read_activity_table(spark, folder + "/table").select("row_key", *ACTIVITY_FIELDS)


def stream_cells_to_activity_rows(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "activity_cells")
    return run_cells_to_activity_rows(spark, source, job_folder(spark, "cells_to_activity_rows", source))


# ---------------------------------------------------------------------------------------------
# Model refreshes


def run_forecast_refresh(spark: SparkSession, source: str, folder: str, grid: Grid, order=ORDER,
                         horizon: int = HORIZON, max_files_per_trigger: int | None = None) -> DataFrame:
    """Re-forecast the next active times of the users with new activity in each micro-batch.

    Activity times are logged per micro-batch, also those outside ``grid``, so that a later run can
    move it. Every grid has its own forecast table. When a run opens a new one, it first forecasts
    all users that the log shows active in the grid; after that, only users a micro-batch touches
    are forecast again, from their whole activity in the grid.
    """
    ensure_utc(spark)
    obs = _observations(read_stream(spark, source, max_files_per_trigger=max_files_per_trigger))
    activity_log = ChangeLog(spark, folder + "/activity")
    name = f"{grid.start:%Y%m%dT%H%M%S}-{grid.step_seconds}x{grid.size}"
    forecasts_log = ChangeLog(spark, f"{folder}/forecasts/{name}", newest(KEY_COLS))

    def forecast(history: DataFrame) -> DataFrame:
        slots = history.where(grid.contains(F.col("timestamp"))).select(
            *KEY_COLS, grid.slot_of(F.col("timestamp")).alias("slot")).distinct()
        f = fc.fit_forecast_arima(active_slots(slots), grid.size, order, horizon)
        return f.select(content_row_key(*KEY_COLS).alias("row_key"), *KEY_COLS,
                        fc.next_times_text(F.col("forecast"), fc.default_threshold(), grid.end).alias("next_times"),
                        F.lit(1.0).alias("score"))

    def write(batch: DataFrame, batch_id: int) -> None:
        activity_log.write_batch(batch.select(*KEY_COLS, "timestamp").distinct(), batch_id)
        stored = activity_log.read_all()
        touched = stored.where((F.col("batch_id") == batch_id) & grid.contains(F.col("timestamp"))).select(*KEY_COLS).distinct()
        forecasts_log.write_batch(forecast(stored.join(touched, KEY_COLS, "left_semi")), batch_id)

    known = activity_log.read_all()
    if known is not None and not forecasts_log.has_batch(OPENING_BATCH):
        forecasts_log.write_batch(forecast(known), OPENING_BATCH)
    run_to_end(obs.writeStream.foreachBatch(write), folder + "/checkpoint")
    return forecasts_log.rows(
        "row_key string, enterpriseid string, userid string, next_times string, score double")


def stream_forecast_refresh(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "user_times")
    return run_forecast_refresh(spark, source, job_folder(spark, "forecast_refresh", source), time_grid(AS_OF))


def run_product_recommendation_refresh(spark: SparkSession, source: str, folder: str, retrain_every: int = 1,
                                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the stored views, retrain the product model every ``retrain_every`` micro-batches and
    upsert fresh scores (content row keys) for the pairs viewed since the last retraining."""
    from habitcast.operators import als
    from habitcast.operators.ratings import product_ratings
    from habitcast.plans.products import MAX_ITER, RANK, REG, SEED

    views = read_stream(spark, source, max_files_per_trigger=max_files_per_trigger)
    fresh = views.select("row_key", "userid", "productid").dropDuplicates(["row_key"])
    views_log = ChangeLog(spark, folder + "/views")
    scores_log = ChangeLog(spark, folder + "/table", newest(["userid", "productid"]))

    def write(batch: DataFrame, batch_id: int) -> None:
        views_log.write_batch(batch, batch_id)
        if (batch_id + 1) % retrain_every:
            return
        stored = views_log.read_all()
        model, _ = als.fit_als(product_ratings(stored.drop("batch_id")), rank=RANK, max_iter=MAX_ITER, reg=REG, seed=SEED)
        recent = stored.where(F.col("batch_id") > batch_id - retrain_every).where(
            F.col("userid").isNotNull() & F.col("productid").isNotNull()).select("userid", "productid").distinct()
        scored = model.score_pairs(recent, "userid", "productid")
        scores_log.write_batch(scored.select(content_row_key("userid", "productid").alias("row_key"),
                                             "userid", "productid", "score"), batch_id)

    run_to_end(fresh.writeStream.foreachBatch(write), folder + "/checkpoint")
    return scores_log.rows("row_key string, userid string, productid string, score double")


def stream_product_recommendation_refresh(spark: SparkSession, root: str) -> DataFrame:
    source = table_files(root, "product_page_views")
    return run_product_recommendation_refresh(spark, source, job_folder(spark, "product_recommendation_refresh", source))

