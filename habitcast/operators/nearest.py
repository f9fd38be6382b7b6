"""Finds, for events of one log, the event of another log that is nearest in time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _hour(at: Column) -> Column:
    return F.floor(F.unix_seconds(at) / 3600)


def nearest_in_time(events: DataFrame, others: DataFrame, key: str, at: str, value: str, out: str) -> DataFrame:
    """``events`` with ``value`` of the row of ``others (key, at, value)`` nearest in time, and its time as ``out``.

    Both are null where ``key`` or the time is null or ``others`` lacks the key. At equal distance the
    earlier row counts, at equal times the smallest value. ``at`` names the time column of ``events``;
    that of ``others`` is called ``timestamp``.

    Each key's timeline is cut into hours, and every hour with events gets the last row before it and
    the first after it. So even the busiest key is spread over as many tasks as it has hours.
    """
    columns = events.columns
    dated = F.col(key).isNotNull() & F.col(at).isNotNull()
    asked = events.where(dated).select(
        F.col(key).alias("key"), _hour(F.col(at)).alias("hour"), F.col(at).alias("at"), F.struct(*columns).alias("event"))
    known = others.where(F.col(key).isNotNull() & F.col("timestamp").isNotNull()).groupBy(
        F.col(key).alias("key"), F.col("timestamp").alias("at")).agg(F.min(value).alias("value")).select(
        "key", _hour(F.col("at")).alias("hour"), F.struct("at", "value").alias("found"))

    hours = known.groupBy("key", "hour").agg(F.min("found").alias("first"), F.max("found").alias("last")).withColumn(
        "asked", F.lit(False)).unionByName(
        asked.select("key", "hour").distinct().withColumn("asked", F.lit(True)), allowMissingColumns=True).groupBy(
        "key", "hour").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.max("asked").alias("asked"))
    by_hour = Window.partitionBy("key")
    earlier = by_hour.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    later = by_hour.orderBy(F.desc("hour")).rowsBetween(Window.unboundedPreceding, -1)
    around = hours.select("key", "hour", "asked", F.last("last", ignorenulls=True).over(earlier).alias("before"),
                          F.last("first", ignorenulls=True).over(later).alias("after"))
    carried = around.where("asked").select("key", "hour", F.explode(F.array("before", "after")).alias("found")).where(
        F.col("found").isNotNull())

    timeline = known.unionByName(carried).withColumn("at", F.col("found.at")).unionByName(asked, allowMissingColumns=True)
    # both frames take in rows of the same time
    within = Window.partitionBy("key", "hour")
    near = timeline.select("event", "at", F.last("found", ignorenulls=True).over(within.orderBy("at")).alias("before"),
                           F.last("found", ignorenulls=True).over(within.orderBy(F.desc("at"))).alias("after")).where(
        F.col("event").isNotNull())
    since = F.unix_micros("at") - F.unix_micros("before.at")
    until = F.unix_micros("after.at") - F.unix_micros("at")
    nearest = F.when(F.col("after").isNull() | (since <= until), F.col("before")).otherwise(F.col("after"))
    matched = near.select("event.*", nearest.alias("_nearest")).select(
        *columns, F.col("_nearest.value").alias(value), F.col("_nearest.at").alias(out))
    return matched.unionByName(events.where(~dated), allowMissingColumns=True)
