"""Jobs about tenants: whose product views are whose, and how many users come back."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.functions.times import utc_day
from habitcast.operators.cleaning import activity_observations, distinct_rows
from habitcast.operators.nearest import nearest_in_time
from habitcast.operators.series import utc
from habitcast.plans.sql_fragments import OBSERVATIONS_CTE
from habitcast.session import ensure_utc
from habitcast.sources.tables import Store, read_input

FIRST_TIME, AS_OF = utc("2026-01-01T00:00:00Z"), utc("2026-03-30T00:00:00Z")


def assign_views_to_tenants(spark: SparkSession, root: str | Store) -> DataFrame:
    """Every product view with the tenant of its user's activity nearest in time.

    Views carry no tenant, though one user id can belong to several. With the tenant known, product
    results can be kept apart by tenant. ``active_at`` is the time of that activity. Both are null for
    views without a user or a time, and for users without activity.
    """
    ensure_utc(spark)
    views = distinct_rows(read_input(spark, root, "product_view_log").select("row_key", "userid", "productid", "viewed_at"))
    activity = activity_observations(read_input(spark, root, "user_times"))
    return nearest_in_time(views, activity, "userid", "viewed_at", "enterpriseid", "active_at")


def tenant_retention(spark: SparkSession, root: str | Store, since: datetime = FIRST_TIME, as_of: datetime = AS_OF) -> DataFrame:
    """How many of the users who first appeared in a week were active again in each later week, per tenant.

    Weeks start on Monday, UTC. Activity outside ``since`` to ``as_of`` is ignored, which leaves out
    reset clocks. Weeks in which nobody came back have a row too.
    """
    ensure_utc(spark)
    seen = activity_observations(read_input(spark, root, "user_times")).where(
        (F.col("timestamp") >= F.lit(since)) & (F.col("timestamp") < F.lit(as_of)))
    week = F.trunc(utc_day(F.col("timestamp")), "week")
    # a user has at most one entry per week
    users = seen.select("enterpriseid", "userid", week.alias("week")).groupBy("enterpriseid", "userid").agg(
        F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    active = users.select("enterpriseid", "cohort_week", F.explode("weeks").alias("week")).groupBy(
        "enterpriseid", "cohort_week", (F.date_diff("week", "cohort_week") / 7).cast("int").alias("weeks_later")).agg(
        F.count("*").alias("n_active"))
    last_week = F.trunc(F.lit((as_of - timedelta(microseconds=1)).date()), "week")
    grid = active.where("weeks_later = 0").select(
        "enterpriseid", "cohort_week", F.col("n_active").alias("n_cohort"),
        F.explode(F.sequence(F.lit(0), (F.date_diff(last_week, "cohort_week") / 7).cast("int"))).alias("weeks_later"))
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["enterpriseid", "cohort_week", "weeks_later"], "left").select(
        "enterpriseid", "cohort_week", "weeks_later", "n_cohort", n_active.alias("n_active"),
        (n_active / F.col("n_cohort")).alias("retention"))


ASSIGN_VIEWS_TO_TENANTS_SQL = (
    f"WITH {OBSERVATIONS_CTE}, a AS (SELECT userid, ts, min(enterpriseid) AS enterpriseid FROM obs GROUP BY ALL), "
    "v AS (SELECT DISTINCT row_key, userid, productid, viewed_at::TIMESTAMP AS viewed_at FROM product_view_log), "
    "n AS (SELECT v.*, b.ts AS before_ts, b.enterpriseid AS before_id, c.ts AS after_ts, c.enterpriseid AS after_id FROM v "
    "ASOF LEFT JOIN a b ON v.userid = b.userid AND v.viewed_at >= b.ts "
    "ASOF LEFT JOIN a c ON v.userid = c.userid AND v.viewed_at <= c.ts), "
    "e AS (SELECT *, after_ts IS NULL OR coalesce(viewed_at - before_ts <= after_ts - viewed_at, false) AS earlier FROM n) "
    "SELECT row_key, userid, productid, viewed_at, CASE WHEN earlier THEN before_id ELSE after_id END AS enterpriseid, "
    "CASE WHEN earlier THEN before_ts ELSE after_ts END AS active_at FROM e")

TENANT_RETENTION_SQL = (
    f"WITH {OBSERVATIONS_CTE}, w AS (SELECT DISTINCT enterpriseid, userid, date_trunc('week', ts)::DATE AS week FROM obs "
    "WHERE ts >= '2026-01-01' AND ts < '2026-03-30'), "
    "c AS (SELECT enterpriseid, userid, min(week) AS cohort_week FROM w GROUP BY ALL), "
    "n AS (SELECT enterpriseid, cohort_week, count(*) AS n_cohort FROM c GROUP BY ALL), "
    "g AS (SELECT n.*, unnest(range(0, (DATE '2026-03-23' - cohort_week) // 7 + 1))::INTEGER AS weeks_later FROM n), "
    "r AS (SELECT c.enterpriseid, c.cohort_week, (w.week - c.cohort_week) // 7 AS weeks_later, count(*) AS n_active "
    "FROM c JOIN w USING (enterpriseid, userid) GROUP BY ALL) "
    "SELECT enterpriseid, cohort_week, weeks_later, n_cohort, coalesce(n_active, 0) AS n_active, "
    "coalesce(n_active, 0) / n_cohort AS retention FROM g LEFT JOIN r USING (enterpriseid, cohort_week, weeks_later)")
