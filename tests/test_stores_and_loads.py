"""Daily activity, stored models, co-viewed products, and results written as cells to any store."""

import random
import struct
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from conftest import root
from habitcast.operators.co_views import co_viewed
from habitcast.operators.series import utc
from habitcast.plans import activity, forecasts, products, serving
from habitcast.sources.cells import cells_to_rows, latest_cells
from habitcast.sources.sinks import Target, read_sink, write_table
from habitcast.sources.tables import EmptyTableError, MissingTableError, Store
from duckdb_compare import compare, duck

ODD_CELL = "row_key string, family string, qualifier string, version long, value binary"


def test_cells_of_other_qualifiers_count(spark, tmp_folder):
    rows = [("r1", "info", "userid", 1, b"u1"), ("r1", "info", "device", 9, b"phone"), ("r2", "info", "device", 3, b"tv"),
            ("r3", "meta", "agent", 5, b"x")]
    spark.createDataFrame(rows, ODD_CELL).write.parquet(f"{tmp_folder}/activity_cells.parquet")
    for batches in (1, 3):
        found = activity.upsert_activity_rows_from_cells(spark, tmp_folder, batches=batches)
        assert sorted(tuple(r) for r in found.collect()) == [("r1", None, "u1", None, 9), ("r2", None, None, None, 3)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_daily_activity_whatever_the_loads(spark, tables, tmp_folder):
    source, target = root(tables), f"{tmp_folder}/table"
    log = spark.read.parquet(f"{source}/user_times.parquet")
    for i, part in enumerate(("crc32(row_key) % 3 = 2", "crc32(row_key) % 3 < 2", "crc32(row_key) % 5 = 0")):
        log.where(part).write.parquet(f"{tmp_folder}/{i}/user_times.parquet")
        found = activity.load_activity_by_day(spark, f"{tmp_folder}/{i}", target)
    want = duck(source).execute(activity.LOAD_ACTIVITY_BY_DAY_SQL).fetchall()
    assert not compare(found.collect(), want)
    aligned = forecasts.align_activity(spark, source, daily=target)
    whole = forecasts.align_activity(spark, source)
    assert aligned.exceptAll(whole).isEmpty() and whole.exceptAll(aligned).isEmpty()


def test_a_load_changes_only_its_days(spark, tmp_folder):
    table = activity.daily_activity(spark, tmp_folder)
    day = date(2026, 3, 2)

    def rows(*days):
        return spark.createDataFrame([(f"k{d}", "e", "u", utc("2026-03-02") + timedelta(days=d), day + timedelta(days=d))
                                      for d in days], activity.DAILY_SCHEMA)

    table.merge(rows(0, 1, 2))
    table.merge(rows(2, 3))
    newest = {d: p.rsplit("/", 2)[1] for d, p in table._days().items()}
    assert [newest[day + timedelta(days=i)][-1] for i in range(4)] == ["0", "0", "1", "1"]
    assert table.read().count() == 4
    # a load that stopped before its end leaves files, but not the mark of a finished write
    spark.range(3).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{tmp_folder}/_version=2")
    assert table.read().count() == 4
    few = table.read(day + timedelta(days=1), day + timedelta(days=2))
    assert sorted(r["row_key"] for r in few.collect()) == ["k1", "k2"]
    assert all("day=2026-03-02" not in f and "day=2026-03-05" not in f for f in few.inputFiles())
    table.merge(rows())
    table.merge(rows(0))
    assert table.read().count() == 4


def test_stored_models(spark, tmp_folder):
    source, models = root("sf0.001"), f"{tmp_folder}/models"
    fresh = forecasts.forecast_activity_times(spark, source, sink=None)
    same = forecasts.forecast_from_stored_fits(spark, source, models, fitted_at=forecasts.AS_OF)
    key = ["enterpriseid", "userid", "next_times"]
    assert same.where("has_fit").count() == same.count() == fresh.count() > 0
    assert same.select(key).exceptAll(fresh.select(key)).isEmpty()
    later = forecasts.forecast_from_stored_fits(spark, source, models).cache()
    assert later.count() == fresh.count()
    assert later.where("not has_fit").count() > 0 and later.where("not has_fit and next_times <> ''").isEmpty()
    assert not later.where("has_fit and next_times <> ''").isEmpty()
    # activity after the models were fitted never changes them
    log = spark.read.parquet(f"{source}/user_times.parquet")
    kept = activity.activity_observations(log).where(F.col("timestamp") < F.lit(forecasts.FITTED_AT)).select("row_key")
    log.join(kept, "row_key", "left_semi").write.parquet(f"{tmp_folder}/early/user_times.parquet")
    forecasts.store_activity_models(spark, f"{tmp_folder}/early", f"{tmp_folder}/early_models")
    assert read_sink(spark, f"{tmp_folder}/early_models").exceptAll(read_sink(spark, models)).isEmpty()


def similar_by_force(pairs, k):
    viewers = {}
    for user, item in pairs:
        viewers.setdefault(item, set()).add(user)
    out = set()
    for item, own in viewers.items():
        found = sorted((-len(own & s) / len(own | s), other.encode(), len(own & s)) for other, s in viewers.items()
                       if other != item and own & s)
        out |= {(item, i + 1, other.decode(), n, -x) for i, (x, other, n) in enumerate(found[:k])}
    return out


@pytest.mark.parametrize("busy", [4, 12, 1_000])
def test_similar_items_equal_brute_force(spark, busy):
    draw = random.Random(busy)
    items = [f"p{i}" for i in range(60)] + ["", " p1", "é", "P1"]
    pairs = {("all", i) for i in items} | {("most", i) for i in items[:50]} | {("some", i) for i in items[20:35]}
    pairs |= {(f"u{u}", i) for u in range(40) for i in draw.sample(items, draw.randint(1, 8))} | {("alone", "only here")}
    found = co_viewed(spark.createDataFrame(sorted(pairs), "user string, item string"), k=5, busy=busy)
    assert {tuple(r) for r in found.collect()} == similar_by_force(pairs, 5)


def test_similar_items_of_an_empty_table(spark):
    assert co_viewed(spark.createDataFrame([], "user string, item string")).count() == 0


def test_stopped_overwrite_leaves_the_old_rows(spark, tmp_folder):
    sink = f"{tmp_folder}/out"
    write_table(spark.range(5), sink, "overwrite")
    with pytest.raises(Exception, match="stopped halfway"):
        write_table(spark.range(9).where("if(id = 7, raise_error('stopped halfway'), true)"), sink, "overwrite")
    assert read_sink(spark, sink).count() == 5
    write_table(spark.range(7), sink, "overwrite")
    write_table(spark.range(2), sink, "append")
    assert read_sink(spark, sink).count() == 9


def test_cells_from_a_catalog_table_to_another_format(spark, tmp_folder):
    for name in ("product_page_views", "user_times"):
        spark.read.parquet(f"{root('sf0.001')}/{name}.parquet").createOrReplaceTempView(f"shop_{name}")
    store = Store({name: f"shop_{name}" for name in ("product_page_views", "user_times")})
    sinks = [Target(f"{tmp_folder}/{name}", "orc", {"compression": "zlib"}) for name in ("products", "forecasts")]
    first = serving.publish_recommendation_cells(spark, store, *sinks, version=1_000).cache()
    serving.publish_recommendation_cells(spark, store, *sinks, version=2_000)
    stored = read_sink(spark, sinks[0])
    assert stored.count() == 2 * latest_cells(stored).count() and {r[0] for r in latest_cells(stored).select("version").distinct().collect()} == {2_000}
    assert first.groupBy("table_name", "row_key", "qualifier").count().where("count > 1").isEmpty()
    back = cells_to_rows(stored, ["userid", "productid"]).exceptAll(
        products.content_row_keys(spark, root("sf0.001")).select("row_key", "userid", "productid"))
    assert back.isEmpty()
    scores = [struct.unpack(">d", r["value"])[0] for r in stored.where("qualifier = 'score'").collect()]
    assert scores and all(0.9 < s < 1.1 for s in scores)
    times = cells_to_rows(read_sink(spark, sinks[1]), ["enterpriseid", "userid", "next_times", "score"]).collect()
    assert len(times) == len({(r["enterpriseid"], r["userid"]) for r in times}) and {r["score"] for r in times} == {"1"}
    with pytest.raises(MissingTableError):
        serving.publish_recommendation_cells(spark, Store({"product_page_views": "nowhere"}), *sinks)
    spark.createDataFrame([], "row_key string, userid string, productid string").createOrReplaceTempView("shop_empty")
    with pytest.raises(EmptyTableError):
        serving.publish_recommendation_cells(spark, Store({"product_page_views": "shop_empty"}), *sinks)
