"""Regular time grids and per-user activity series.

A :class:`Grid` is ``size`` slots of ``step`` seconds ending just before ``as_of``. Activity is
placed on it sparsely (one row per active key and slot); a user's dense series is packed into
one array row per key, so the dense form is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.functions.keys import tenant_key
from habitcast.functions.times import parse_activity_time
from habitcast.operators.cleaning import distinct_rows

KEY_COLS = ["enterpriseid", "userid"]


@dataclass(frozen=True)
class Grid:
    """``size`` slots of ``step_seconds``; slot ``s`` starts at ``start + s * step``."""

    start: datetime
    step_seconds: int
    size: int

    @property
    def end(self) -> datetime:
        return self.start + timedelta(seconds=self.step_seconds * self.size)

    @property
    def start_micros(self) -> int:
        return int(self.start.timestamp()) * 1_000_000

    @property
    def step_micros(self) -> int:
        return self.step_seconds * 1_000_000

    def slot_of(self, ts: Column) -> Column:
        return F.floor((F.unix_micros(ts) - F.lit(self.start_micros)) / F.lit(self.step_micros)).cast("long")

    def slot_time(self, slot: Column) -> Column:
        return F.timestamp_micros(F.lit(self.start_micros) + slot.cast("long") * F.lit(self.step_micros))

    def contains(self, ts: Column) -> Column:
        return (ts >= F.lit(self.start)) & (ts < F.lit(self.end))

    def covers(self, ts: Column) -> Column:
        """:meth:`contains` for a parsed time; it names ``ts`` once, as a filter parses the text again at each mention."""
        return F.floor((F.unix_micros(ts) - F.lit(self.start_micros)) / F.lit(self.size * self.step_micros)) == 0


def utc(text: str) -> datetime:
    """``'2026-03-30T00:00:00Z'`` (or without the zone) as an aware UTC datetime."""
    return datetime.fromisoformat(text.replace("Z", "+00:00")).replace(tzinfo=timezone.utc)


def time_grid(as_of: datetime, lookback: timedelta = timedelta(days=14), step: timedelta = timedelta(minutes=15)) -> Grid:
    """The grid ``[as_of - lookback, as_of)``; forecast step 0 then falls on ``as_of``."""
    size = int(lookback / step)
    return Grid(as_of - step * size, int(step.total_seconds()), size)


def grid_frame(spark: SparkSession, grid: Grid) -> DataFrame:
    """``(slot, slot_ts)`` for every slot of the grid."""
    return spark.range(grid.size).select(F.col("id").alias("slot"), grid.slot_time(F.col("id")).alias("slot_ts"))


def window_observations(user_times: DataFrame, grid: Grid) -> DataFrame:
    """Stored activity rows inside the grid: ``(row_key, enterpriseid, userid, timestamp)``.

    Cleaning and the window filter run before de-duplication, so only rows inside the window
    are shuffled by row key. Activity with typed times (a column ``ts``), as a daily table holds
    it, is clean already and only cut to the window.
    """
    if "ts" in user_times.columns:
        return user_times.where(grid.contains(F.col("ts"))).select("row_key", *KEY_COLS, F.col("ts").alias("timestamp"))
    ts = parse_activity_time("created_at")
    rows = user_times.select(
        "row_key", "enterpriseid", "userid", ts.alias("timestamp"),
        tenant_key("enterpriseid", "userid").alias("_key"),
    ).where(F.col("_key").isNotNull() & grid.covers(F.col("timestamp")))
    return distinct_rows(rows.drop("_key"))


def slot_counts(observations: DataFrame, grid: Grid) -> DataFrame:
    """Sparse counts ``(enterpriseid, userid, slot, slot_ts, n)`` of observations per slot."""
    inside = observations.where(grid.covers(F.col("timestamp")))
    return inside.groupBy(*KEY_COLS, grid.slot_of(F.col("timestamp")).alias("slot")).agg(
        F.count("*").alias("n")).withColumn("slot_ts", grid.slot_time(F.col("slot"))).select(
        *KEY_COLS, "slot", "slot_ts", "n")


def active_slots(counts: DataFrame) -> DataFrame:
    """Per key the sorted array of its active slots; at most ``grid.size`` entries per key."""
    return counts.groupBy(*KEY_COLS).agg(F.array_sort(F.collect_list("slot")).alias("slots"))


def pack_series(active: DataFrame, grid: Grid) -> DataFrame:
    """Dense 0/1 series per key: ``values[i]`` is 1.0 when slot ``i`` is active.

    Built with array functions on the key's own row; nothing is joined or shuffled.
    """
    values = F.transform(F.sequence(F.lit(0), F.lit(grid.size - 1)),
                         lambda i: F.when(F.array_contains(F.col("slots"), i.cast("long")), 1.0).otherwise(0.0))
    return active.select(*KEY_COLS, values.alias("values"), F.size("slots").alias("n_active"))


def dense_rows(active: DataFrame, grid: Grid) -> DataFrame:
    """Dense long form ``(enterpriseid, userid, slot, slot_ts, value)`` from sorted active slots.

    Every key's row is exploded over the grid and each slot tested against the key's own small
    slot array: generated code, no join and no shuffle.
    """
    exploded = active.select(*KEY_COLS, "slots", F.explode(F.sequence(F.lit(0), F.lit(grid.size - 1))).alias("_s"))
    slot = F.col("_s").cast("long")
    return exploded.select(*KEY_COLS, slot.alias("slot"), grid.slot_time(slot).alias("slot_ts"),
                           F.when(F.array_contains(F.col("slots"), slot), 1.0).otherwise(0.0).alias("value"))


def to_instants(counts: DataFrame, grid: Grid) -> DataFrame:
    """One row per active slot listing its active keys, sorted by key: the transposed view.

    Only active (key, slot) entries are gathered; an instant's list holds the keys active at that
    instant, which is what the transposed view must return.
    """
    entries = counts.select(
        "slot_ts", F.struct(tenant_key("enterpriseid", "userid").alias("key"), F.lit(1.0).alias("value")).alias("e"))
    return entries.groupBy("slot_ts").agg(F.array_sort(F.collect_list("e")).alias("entries")).select(
        "slot_ts", "entries", F.size("entries").alias("n_keys"))
