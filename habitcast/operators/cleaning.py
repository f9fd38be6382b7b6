"""Cleaning of raw activity and view logs.

Stored rows may be delivered more than once; copies of a ``row_key`` are identical in every
column. Filters and projections are applied *before* de-duplication (equivalent, since copies
are identical), so the de-duplicating shuffle carries only the columns a job needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitcast.functions.keys import tenant_key
from habitcast.functions.times import parse_activity_time

VALID_FROM = "2026-01-01 00:00:00"
VALID_TO = "2026-12-31 23:59:59"


def distinct_rows(df: DataFrame, key: str = "row_key") -> DataFrame:
    """One row per stored key: re-delivered copies removed.

    Copies of a key are identical in every column, so removing duplicate rows is removing
    duplicate keys; ``distinct`` plans as a hash aggregation with no aggregate buffers, where
    keeping the first row per key would plan as a sort-based aggregation over string buffers.
    ``key`` must be one of the columns.
    """
    if key not in df.columns:
        raise ValueError(f"{key} is not a column of the rows to de-duplicate")
    return df.distinct()


def activity_observations(user_times: DataFrame) -> DataFrame:
    """Activity rows with a parsed time and a tenant user key, one per row key.

    Output ``(row_key, enterpriseid, userid, key, timestamp)``. Rows whose time text does not
    parse, whose tenant or user is null, or whose tenant id contains ':' are dropped.
    """
    parsed = user_times.select(
        "row_key", "enterpriseid", "userid",
        tenant_key("enterpriseid", "userid").alias("key"),
        parse_activity_time("created_at").alias("timestamp"),
    ).where(F.col("key").isNotNull() & F.col("timestamp").isNotNull())
    return distinct_rows(parsed)


def load_observations(user_times: DataFrame, strict: bool = False) -> DataFrame:
    """Time-series observations ``(timestamp, key, activity = 1.0)`` over the whole log.

    With ``strict=True`` a row without a parseable time or a valid tenant user key stops the
    job instead of being dropped.
    """
    if strict:
        complete = tenant_key("enterpriseid", "userid").isNotNull() & parse_activity_time("created_at").isNotNull()
        if not user_times.where(~complete).limit(1).isEmpty():
            raise ValueError("incomplete activity rows found and strict=True")
    return activity_observations(user_times).select(
        "timestamp", "key", F.lit(1.0).alias("activity")
    )


def with_parsed_time(df: DataFrame, text_col: str = "created_at", out: str = "ts") -> DataFrame:
    return df.withColumn(out, parse_activity_time(text_col))


def quarantine_reason(enterprise_known: Column, ts: Column) -> Column:
    """First validation rule an activity row breaks, or null for a good row.

    Order: null_tenant, bad_tenant (':' in the id), unknown_tenant, null_user (null or empty),
    bad_time (missing or unparseable), out_of_range (outside calendar year 2026, UTC).
    """
    e, u = F.col("enterpriseid"), F.col("userid")
    return (
        F.when(e.isNull(), F.lit("null_tenant"))
        .when(e.contains(":"), F.lit("bad_tenant"))
        .when(~enterprise_known, F.lit("unknown_tenant"))
        .when(u.isNull() | (u == ""), F.lit("null_user"))
        .when(ts.isNull(), F.lit("bad_time"))
        .when((ts < F.lit(VALID_FROM).cast("timestamp")) | (ts > F.lit(VALID_TO).cast("timestamp")),
              F.lit("out_of_range"))
    )


def validate_activity(user_times: DataFrame, enterprises: DataFrame) -> DataFrame:
    """Distinct activity rows with a ``reason`` column (null when the row is valid).

    The tenant check is a left join against the tenant directory; it is small (one row per
    tenant) and the planner broadcasts it at run time when its size allows.
    """
    rows = distinct_rows(user_times)
    known = enterprises.select(F.col("id").alias("_tenant"), F.lit(True).alias("_known")).dropDuplicates(["_tenant"])
    joined = rows.join(known, rows["enterpriseid"] == known["_tenant"], "left")
    ts = parse_activity_time("created_at")
    return joined.select(
        *[rows[c] for c in rows.columns],
        quarantine_reason(F.coalesce(F.col("_known"), F.lit(False)), ts).alias("reason"),
    )
