"""Ratings for collaborative filtering: ``(user, item, rating)`` rows.

Every stored view or activity is one rating of 1.0. Ids are exact text: case, spaces and
Unicode matter and empty text is an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from habitcast.functions.keys import tenant_key
from habitcast.functions.times import parse_activity_time, utc_time_of_day_text
from habitcast.operators.cleaning import distinct_rows


def require_complete(df: DataFrame, complete: Column, what: str) -> None:
    """Raise when some row fails ``complete`` (reads until the first such row)."""
    if not df.where(~complete).limit(1).isEmpty():
        raise ValueError(f"incomplete {what} rows found and strict=True")


def product_ratings(views: DataFrame, strict: bool = False) -> DataFrame:
    """One rating 1.0 per stored view with both ids; a pair viewed k times gives k rows.

    Views missing an id are dropped, or with ``strict=True`` make the job stop.
    """
    complete = F.col("userid").isNotNull() & F.col("productid").isNotNull()
    if strict:
        require_complete(views, complete, "view")
    kept = views.select("row_key", "userid", "productid").where(complete)
    return distinct_rows(kept).select(
        F.col("userid").alias("user"), F.col("productid").alias("item"), F.lit(1.0).alias("rating")
    )


def time_ratings(user_times: DataFrame, strict: bool = False) -> DataFrame:
    """Tenant-scoped time ratings: user ``tenant::userid``, item ``tenant::created_at`` (raw text).

    Rows with a null part or a tenant id containing ':' are dropped (with ``strict=True`` they
    stop the job); malformed time text is still an item. Tenants never share a user or an item.
    """
    if strict:
        require_complete(user_times, tenant_key("enterpriseid", "userid").isNotNull()
                         & F.col("created_at").isNotNull(), "activity")
    kept = user_times.select(
        "row_key",
        tenant_key("enterpriseid", "userid").alias("user"),
        tenant_key("enterpriseid", "created_at").alias("item"),
    ).where(F.col("user").isNotNull() & F.col("item").isNotNull())
    return distinct_rows(kept).select("user", "item", F.lit(1.0).alias("rating"))


def time_slot_ratings(user_times: DataFrame, step_seconds: int = 900) -> DataFrame:
    """Time-of-day ratings: item ``tenant::HH:mm``, the UTC time of day floored to the step."""
    kept = user_times.select(
        "row_key",
        tenant_key("enterpriseid", "userid").alias("user"),
        "enterpriseid",
        parse_activity_time("created_at").alias("ts"),
    ).where(F.col("user").isNotNull() & F.col("ts").isNotNull())
    return distinct_rows(kept).select(
        "user", tenant_key("enterpriseid", utc_time_of_day_text(F.col("ts"), step_seconds)).alias("item"),
        F.lit(1.0).alias("rating"),
    )


def rating_pairs(ratings: DataFrame) -> DataFrame:
    """The (user, item) pairs to score: the ratings without their values."""
    return ratings.select("user", "item")


def pair_counts(ratings: DataFrame) -> DataFrame:
    """One row per distinct (user, item) with ``k``, its number of ratings."""
    return ratings.groupBy("user", "item").agg(F.count("*").alias("k"))
