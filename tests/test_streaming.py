"""Streaming jobs over files arriving in several parts, including restarts and re-deliveries."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import root
from habitcast.operators.series import time_grid
from habitcast.plans import activity, forecasts, products
from habitcast.plans.forecasts import AS_OF
from habitcast.streaming import jobs
from duckdb_compare import compare


def _split(table: str, folder: str, parts: int = 4, redeliver: bool = True) -> list[str]:
    """Write a table as ``parts`` files in arrival order (plus a re-delivered copy of part 0)."""
    t = pq.read_table(os.path.join(root("sf0.001"), f"{table}.parquet"))
    n = t.num_rows
    os.makedirs(folder, exist_ok=True)
    paths = []
    for i in range(parts):
        chunk = t.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        paths.append(os.path.join(folder, f"part-{i}.parquet"))
        pq.write_table(chunk, paths[-1])
    if redeliver:
        pq.write_table(t.slice(0, n // parts), os.path.join(folder, "part-9-again.parquet"))
    return paths


def _same(a, b):
    assert not compare(a.collect(), b.collect()), compare(a.collect(), b.collect())


def test_view_counts_survive_restart_and_redelivery(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    t = pq.read_table(os.path.join(root("sf0.001"), "product_page_views.parquet"))
    os.makedirs(src)
    half = t.num_rows // 2
    pq.write_table(t.slice(0, half), os.path.join(src, "a.parquet"))
    first = jobs.run_product_view_counts(spark, src, tmp_folder + "/job", max_files_per_trigger=1)
    assert first.count() > 0
    pq.write_table(t.slice(half), os.path.join(src, "b.parquet"))
    pq.write_table(t.slice(0, half), os.path.join(src, "c-redelivered.parquet"))
    final = jobs.run_product_view_counts(spark, src, tmp_folder + "/job", max_files_per_trigger=1)
    want = products.product_view_counts(spark, root("sf0.001")).select("productid", "n_views")
    _same(final, want)


@pytest.mark.parametrize("runner,batch", [
    (jobs.run_dedupe, activity.dedupe_user_times),
    (jobs.run_first_seen_users, None),
])
def test_activity_streams_equal_batch_results(spark, tmp_folder, runner, batch):
    src = os.path.join(tmp_folder, "in")
    _split("user_times", src)
    out = runner(spark, src, tmp_folder + "/job", max_files_per_trigger=1)
    if batch is not None:
        _same(out, batch(spark, root("sf0.001")))
    else:
        obs = activity._observations(spark, root("sf0.001"))
        from pyspark.sql import functions as F

        want = obs.groupBy("enterpriseid", "userid").agg(F.min("timestamp").alias("first_ts"),
                                                         F.count("*").alias("n_events"))
        _same(out, want)


@pytest.mark.parametrize("latest_first", [False, True])
def test_slot_counts_stream_equals_batch(spark, tmp_folder, latest_first):
    src = os.path.join(tmp_folder, "in")
    paths = _split("user_times", src)
    if latest_first:  # the oldest activity arrives weeks late and still counts
        for i, path in enumerate(reversed(paths)):
            os.utime(path, (1_000_000_000 + 100 * i,) * 2)
    out = jobs.run_activity_slot_counts(spark, src, tmp_folder + "/job", time_grid(AS_OF), max_files_per_trigger=1)
    _same(out, forecasts.activity_slot_counts(spark, root("sf0.001")))


def test_hourly_activity_stream_counts_every_row(spark, tmp_folder):
    from pyspark.sql import functions as F

    src = os.path.join(tmp_folder, "in")
    _split("user_times", src)
    out = jobs.run_tenant_hourly_activity(spark, src, tmp_folder + "/job", max_files_per_trigger=1)
    obs = activity._observations(spark, root("sf0.001"))
    want = obs.groupBy("enterpriseid", F.date_trunc("hour", "timestamp").alias("window_start")).agg(
        F.count("*").alias("n_events"), F.count_distinct("userid").alias("n_users"))
    _same(out, want)


def test_cell_streams_equal_batch_results(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    _split("activity_cells", src)
    latest = jobs.run_latest_cells(spark, src, tmp_folder + "/latest", max_files_per_trigger=2)
    from habitcast.sources.cells import latest_cells

    _same(latest, latest_cells(spark.read.parquet(root("sf0.001") + "/activity_cells.parquet")))
    rows = jobs.run_cells_to_activity_rows(spark, src, tmp_folder + "/rows", max_files_per_trigger=1)
    _same(rows, activity.activity_cells_to_rows(spark, root("sf0.001")))


def test_upsert_is_independent_of_batch_split_and_repeats(spark, tmp_folder):
    one = activity.upsert_activity_rows_from_cells(spark, root("sf0.001"), target=tmp_folder + "/a", batches=1)
    three = activity.upsert_activity_rows_from_cells(spark, root("sf0.001"), target=tmp_folder + "/b", batches=3)
    _same(one, three)
    cells = spark.read.parquet(root("sf0.001") + "/activity_cells.parquet")
    again = activity.upsert_activity_cells(spark, tmp_folder + "/b", cells.limit(50), batch_id=99)
    _same(again, one)


def test_windowed_stream_drops_rows_later_than_the_watermark(spark, tmp_folder):
    import pyarrow as pa

    src = os.path.join(tmp_folder, "in")
    os.makedirs(src)

    def write(name, rows):
        # made-up activity rows: (row_key, tenant, user, local time text)
        t = pa.table({k: [r[i] for r in rows] for i, k in enumerate(["row_key", "enterpriseid", "userid", "created_at"])})
        pq.write_table(t, os.path.join(src, name))

    write("a.parquet", [("k1", "e1", "u1", "Mon Mar 02 10:05:00 +0000 2026"),
                        ("k2", "e1", "u2", "Mon Mar 02 10:40:00 +0000 2026")])
    write("b.parquet", [("k3", "e1", "u1", "Mon Mar 02 12:30:00 +0000 2026")])
    write("c.parquet", [("k6", "e1", "u2", "Mon Mar 02 13:45:00 +0000 2026")])
    # arrives after the 10:00 window has been emitted: beyond the watermark, and a repeat of k1
    write("d.parquet", [("k4", "e1", "u3", "Mon Mar 02 10:15:00 +0000 2026"),
                        ("k1", "e1", "u1", "Mon Mar 02 10:05:00 +0000 2026")])
    write("e.parquet", [("k5", "e1", "u1", "Mon Mar 02 14:30:00 +0000 2026")])
    out = jobs.run_windowed_active_users(spark, src, tmp_folder + "/job", max_files_per_trigger=1).collect()
    got = {(r.window_start.hour, r.n_events, r.n_users) for r in out}
    assert (10, 2, 2) in got and (12, 1, 1) in got
    assert all(h not in (13, 14) for h, _, _ in got)  # windows still open at the end


def test_forecast_stream_follows_a_moved_window(spark, tmp_folder):
    """A second run with a later window forecasts every user as a batch job would, old activity included."""
    from datetime import timedelta

    src = os.path.join(tmp_folder, "in")
    paths = _split("user_times", src)
    held = paths[-1] + ".later"
    os.rename(paths[-1], held)
    first, second = time_grid(AS_OF - timedelta(days=7)), time_grid(AS_OF)
    settings = {"order": (4, 0, 1), "horizon": 20}
    glob = src + "/*.parquet"
    for grid in (first, second):
        out = jobs.run_forecast_refresh(spark, glob, tmp_folder + "/job", grid, **settings)
        stored = spark.read.parquet(*[p for p in paths if os.path.exists(p)])
        want = forecasts.forecast_rows(forecasts.active_from_activity(stored, grid), grid, grid.end, **settings)
        columns = ["enterpriseid", "userid", "next_times", "score"]
        _same(out.select(columns), want.select(columns))
        if os.path.exists(held):
            os.rename(held, paths[-1])


def _daily_counts(log):
    from pyspark.sql import functions as F

    return (log.where("productid is not null and viewed_at is not null").select("row_key", "productid", "viewed_at").distinct()
            .groupBy("productid", F.to_date("viewed_at").alias("day")).agg(F.count("*").alias("n_views")))


@pytest.mark.parametrize("delay,days_back", [("0 seconds", 0), ("2 days", 0), ("2 days", 1)])
def test_daily_view_counts_with_bounded_state(spark, tmp_folder, delay, days_back):
    """Late views and late copies count rightly, also when the state store has dropped their keys."""
    from datetime import datetime, timedelta, timezone

    now = datetime.now(timezone.utc) - timedelta(days=days_back)
    ahead, behind = now + timedelta(days=400), datetime(1970, 1, 1, tzinfo=timezone.utc)
    # made-up views; the last ones come from clocks far ahead and far behind
    rows = [(f"k{i}", "u" if i % 3 else None, f"p{i % 4}" if i % 7 else None, now - timedelta(hours=i)) for i in range(60)]
    rows += [("a1", "u", "p1", ahead), ("b1", "u", "p1", behind), ("n1", "u", "p1", None)]
    layout = "row_key string, userid string, productid string, viewed_at timestamp"
    src = tmp_folder + "/in"
    parts = [rows[:20] + rows[60:], rows[:5] + rows[20:45], rows[60:] + rows[:30], rows[40:60] + rows[40:50]]
    for part in parts[:2]:
        spark.createDataFrame(part, layout).coalesce(1).write.mode("append").parquet(src)
    jobs.run_daily_view_counts(spark, src, tmp_folder + "/job", delay, max_files_per_trigger=1)
    for part in parts[2:]:
        spark.createDataFrame(part, layout).coalesce(1).write.mode("append").parquet(src)
    out = jobs.run_daily_view_counts(spark, src, tmp_folder + "/job", delay, max_files_per_trigger=1)
    _same(out, _daily_counts(spark.createDataFrame(rows, layout)))
    state = spark.read.format("statestore").load(tmp_folder + "/job/checkpoint").count()
    assert state < 30 if delay == "0 seconds" else state > 30


def test_daily_view_counts_of_the_whole_log(spark, tmp_folder):
    src = os.path.join(tmp_folder, "in")
    _split("product_view_log", src)
    out = jobs.run_daily_view_counts(spark, src, tmp_folder + "/job", max_files_per_trigger=2)
    _same(out, _daily_counts(spark.read.parquet(root("sf0.001") + "/product_view_log.parquet")))


def test_logs_take_snapshots_while_they_grow(spark, tmp_folder, monkeypatch):
    """Sums, newest rows and merged fields stay the same when reads start from a snapshot."""
    from habitcast.sources import changelog
    from habitcast.sources.cells import latest_cells

    monkeypatch.setattr(changelog, "COMPACT_EVERY", 2)
    views, acts, cells = (os.path.join(tmp_folder, x) for x in ("views", "acts", "cells"))
    _split("product_page_views", views), _split("user_times", acts), _split("activity_cells", cells)
    counts = jobs.run_product_view_counts(spark, views, tmp_folder + "/a", max_files_per_trigger=1)
    _same(counts, products.product_view_counts(spark, root("sf0.001")).select("productid", "n_views"))
    hourly = jobs.run_tenant_hourly_activity(spark, acts, tmp_folder + "/b", max_files_per_trigger=1)
    assert hourly.groupBy().sum("n_events").first()[0] == activity._observations(spark, root("sf0.001")).count()
    rows = jobs.run_cells_to_activity_rows(spark, cells, tmp_folder + "/c", max_files_per_trigger=1)
    _same(rows, activity.activity_cells_to_rows(spark, root("sf0.001")))
    latest = jobs.run_latest_cells(spark, cells, tmp_folder + "/d", max_files_per_trigger=1)
    _same(latest, latest_cells(spark.read.parquet(root("sf0.001") + "/activity_cells.parquet")))
    for job in "abcd":
        assert changelog.ChangeLog(spark, f"{tmp_folder}/{job}/table")._base_id() >= 3
