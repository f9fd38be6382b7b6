"""Erasing users from all tables."""

from conftest import root
from habitcast.plans import erasure
from habitcast.sources.sinks import read_sink

TABLES = (*erasure.FLAT_TABLES, *erasure.CELL_TABLES)


def write_tables(spark, folder):
    at = "Mon Mar 02 09:15:02 +0000 2026"
    activity = [("1", "t", "a", at), ("1", "t", "a", at), ("2", "s", "a", at), ("3", None, "a", at), ("4", "t", "b", at),
                ("5", None, "b", at), ("6", "t", None, at), ("7", "t", "b ", at)]
    views = [("1", "a", "p"), ("2", "b", "p"), ("2", "b", "p"), ("3", None, "p")]
    cells = [("c1", "info", "enterpriseid", 1, b"t"), ("c1", "info", "userid", 1, b"x"), ("c1", "info", "userid", 2, b"b"),
             ("c1", "meta", "agent", 1, b"z"), ("c2", "info", "userid", 1, b"a"), ("c3", "meta", "agent", 1, b"b")]
    layout = "row_key string, family string, qualifier string, version long, value binary"
    for name, rows, schema in (
            ("user_times", activity, "row_key string, enterpriseid string, userid string, created_at string"),
            ("product_page_views", views, "row_key string, userid string, productid string"),
            ("product_view_log", views, "row_key string, userid string, productid string"),
            ("activity_cells", cells, layout), ("view_cells", cells[1:], layout)):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_only_rows_of_the_requested_users_go(spark, tmp_folder):
    """User a stays active under another tenant, so rows that name no tenant are kept for a, not for b."""
    write_tables(spark, tmp_folder)
    results = f"{tmp_folder}/scores"
    spark.createDataFrame([("a", 1.0), ("b", 2.0), (None, 3.0)], "userid string, score double").write.parquet(results)
    asked = spark.createDataFrame([("t", "a"), ("t", "b"), ("t", "b"), (None, "a"), ("t", None)], "enterpriseid string, userid string")
    target = f"{tmp_folder}/clean"
    found = erasure.erase_users(spark, tmp_folder, asked, target, results=[results, f"{tmp_folder}/absent"])
    assert {tuple(r) for r in found.collect()} == {
        ("user_times", "1", 2), ("user_times", "4", 1), ("user_times", "5", 1), ("product_page_views", "2", 2),
        ("product_view_log", "2", 2), ("activity_cells", "c1", 4), ("view_cells", "c1", 3)}
    assert {r["userid"] for r in read_sink(spark, results).collect()} == {"a", None}
    store = erasure.erased_store(spark, target)
    assert {r["row_key"] for r in spark.read.parquet(store.source("user_times")).collect()} == {"2", "3", "6", "7"}
    assert erasure.erase_users(spark, store, asked, target, results=[]).isEmpty()


def test_all_other_rows_stay(spark, tmp_folder):
    source, target = root("odd"), f"{tmp_folder}/clean"
    removed = {r[0]: r[1] for r in erasure.erase_users(spark, source, target=target, results=[]).groupBy(
        "table_name").sum("n_removed").collect()}
    store = erasure.erased_store(spark, target)
    assert removed["user_times"] > 0
    for name in TABLES:
        before, after = spark.read.parquet(f"{source}/{name}.parquet"), spark.read.parquet(store.source(name))
        assert after.schema == before.schema and after.exceptAll(before).isEmpty()
        assert before.count() - after.count() == removed.get(name, 0)

