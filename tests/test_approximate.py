"""Approximate aggregates stay within their promised error of the exact answers."""

import numpy as np
from pyspark.sql import functions as F

from conftest import root
from habitcast.plans import activity, products


def _within(approx: int, exact: int) -> bool:
    if exact <= 10:
        return abs(approx - exact) <= 1
    return abs(approx - exact) <= 0.15 * exact


def test_approx_product_viewers(spark):
    exact = {r.productid: (r.n_views, r.n_viewers) for r in products.product_view_counts(spark, root("sf0.01")).collect()}
    approx = products.approx_product_viewers(spark, root("sf0.01")).collect()
    assert len(approx) == len(exact)
    for r in approx:
        assert r.n_views == exact[r.productid][0]
        assert _within(r.approx_viewers, exact[r.productid][1])


def test_approx_tenant_daily_active_users(spark):
    exact = {(r.enterpriseid, r.day): r.n_users for r in activity.tenant_daily_active_users(spark, root("sf0.01")).collect()}
    approx = activity.approx_tenant_daily_active_users(spark, root("sf0.01")).collect()
    assert {(r.enterpriseid, r.day) for r in approx} == set(exact)
    assert all(_within(r.approx_users, exact[(r.enterpriseid, r.day)]) for r in approx)


def test_approx_lateness_quantiles_rank_error(spark):
    from habitcast.functions.times import parse_activity_time

    cells = spark.read.parquet(root("sf0.01") + "/activity_cells.parquet")
    rows = activity.activity_cells_to_rows(spark, root("sf0.01"))
    version = cells.where("family = 'info' and qualifier = 'created_at'").groupBy("row_key").agg(F.max("version").alias("v"))
    delays = rows.join(version, "row_key").select(
        "enterpriseid", (F.col("v") / 1000.0 - F.unix_micros(parse_activity_time("created_at")) / 1e6).alias("d")
    ).where("d is not null and enterpriseid is not null")
    exact = {}
    for r in delays.collect():
        exact.setdefault(r.enterpriseid, []).append(r.d)
    got = activity.approx_lateness_quantiles(spark, root("sf0.01")).collect()
    assert {r.enterpriseid for r in got} == set(exact)
    for r in got:
        d = np.sort(exact[r.enterpriseid])
        n = len(d)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            lo, hi = np.searchsorted(d, v, "left"), np.searchsorted(d, v, "right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1
