"""Table guards, probes and result sinks."""

import pytest
from pyspark.sql.types import StringType, StructField, StructType

from habitcast.plans.probe import probe_table
from habitcast.sources.changelog import ChangeLog
from habitcast.sources.sinks import read_sink, write_table
from habitcast.sources.tables import EmptyTableError, MissingTableError, require_rows, require_table


def test_guards(spark, tmp_folder):
    with pytest.raises(MissingTableError):
        require_table(spark, tmp_folder + "/absent")
    assert require_table(spark, tmp_folder + "/absent", on_missing="skip") is False
    empty = spark.createDataFrame([], "a string")
    with pytest.raises(EmptyTableError):
        require_rows(empty)
    assert require_rows(empty, on_empty="skip") is False


def test_probe_creates_missing_table_and_is_repeatable(spark, tmp_folder):
    path = tmp_folder + "/enterprises"
    first = probe_table(spark, path).collect()
    assert [tuple(r) for r in first] == [(0, None, None)]
    # made-up tenants; the smallest id in byte order wins, name kept as stored
    spark.createDataFrame([("b", " Shop "), ("A", None), ("a", "x")], "id string, name string").write.mode("append").parquet(path)
    assert [tuple(r) for r in probe_table(spark, path).collect()] == [(3, "A", None)]
    assert [tuple(r) for r in probe_table(spark, path).collect()] == [(3, "A", None)]


def test_append_aligns_columns_and_overwrite_replaces(spark, tmp_folder):
    sink = tmp_folder + "/recs"
    write_table(spark.createDataFrame([("k1", 1.0, 3)], "row_key string, score double, view_count long"), sink, "overwrite")
    write_table(spark.createDataFrame([("k2", 2.0)], "row_key string, score double"), sink, "append")
    rows = sorted(tuple(r) for r in read_sink(spark, sink).collect())
    assert rows == [("k1", 1.0, 3), ("k2", 2.0, None)]
    write_table(spark.createDataFrame([("k3", 3.0)], "row_key string, score double"), sink, "overwrite")
    assert [tuple(r) for r in read_sink(spark, sink).collect()] == [("k3", 3.0)]


def test_change_log_replays_are_idempotent(spark, tmp_folder):
    log = ChangeLog(spark, tmp_folder + "/log")
    schema = StructType([StructField("k", StringType()), StructField("v", StringType())])
    log.write_batch(spark.createDataFrame([("a", "1"), ("b", "1")], schema), 0)
    log.write_batch(spark.createDataFrame([("a", "2")], schema), 1)
    log.write_batch(spark.createDataFrame([("a", "2")], schema), 1)
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [("a", "2"), ("b", "1")]
    assert log.next_batch_id() == 2


def test_strict_cleaning_stops_on_incomplete_rows(spark):
    from habitcast.operators.cleaning import load_observations
    from habitcast.operators.ratings import product_ratings, time_ratings

    views = spark.createDataFrame([("k1", "u1", "p1"), ("k2", None, "p1")], "row_key string, userid string, productid string")
    assert product_ratings(views).count() == 1
    with pytest.raises(ValueError):
        product_ratings(views, strict=True)
    acts = spark.createDataFrame([("k1", "e1", "u1", "Mon Mar 02 09:15:02 +0530 2026"), ("k2", "e:1", "u1", "junk")],
                                 "row_key string, enterpriseid string, userid string, created_at string")
    assert load_observations(acts).count() == 1 and time_ratings(acts).count() == 1
    for build in (load_observations, time_ratings):
        with pytest.raises(ValueError):
            build(acts, strict=True)


def test_change_log_compaction_keeps_the_latest_rows(spark, tmp_folder):
    log = ChangeLog(spark, tmp_folder + "/log")
    schema = "k string, v long"
    log.write_batch(spark.createDataFrame([("a", 1), ("b", 1)], schema), 0)
    log.write_batch(spark.createDataFrame([("a", 2)], schema), 1)
    log.compact(["k"])
    log.compact(["k"])
    log.write_batch(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [("a", 2), ("b", 3), ("c", 3)]
    assert log.next_batch_id() == 3
    log.write_batch(spark.createDataFrame([("b", 3), ("c", 3)], schema), 2)
    assert sorted(tuple(r) for r in log.latest(["k"]).collect()) == [("a", 2), ("b", 3), ("c", 3)]


def test_rows_with_other_cells_and_cut_off_characters(spark):
    # made-up cells: a row with none of the fields, and text that ends within a character
    from habitcast.sources.cells import cells_to_rows

    cells = spark.createDataFrame(
        [("a", "info", "other", 5, b"x"), ("b", "info", "userid", 1, b"A\xe2\x82"), ("b", "info", "userid", 0, b"old"),
         ("c", "meta", "agent", 1, b"m"), ("d", "info", "userid", 1, "é€\U0001f600".encode() + b"\xff\xe9z")],
        "row_key string, family string, qualifier string, version long, value binary")
    rows = {r["row_key"]: r["userid"] for r in cells_to_rows(cells, ["userid"]).collect()}
    assert rows == {"a": None, "b": "A\ufffd\ufffd", "d": "é€\U0001f600\ufffd\ufffdz"}


def test_unfinished_snapshots_are_ignored_and_replaced(spark, tmp_folder):
    import os

    from habitcast.sources.changelog import ChangeLog

    log = ChangeLog(spark, tmp_folder + "/log")
    for i in range(3):
        log.write_batch(spark.createDataFrame([("k", i), (f"k{i}", i)], "key string, n long"), i)
    os.makedirs(tmp_folder + "/log/_base/base_id=2")  # what a stop during compaction leaves
    expected = {("k", 2), ("k0", 0), ("k1", 1), ("k2", 2)}
    assert {tuple(r) for r in log.latest(["key"]).collect()} == expected
    log.compact(["key"])
    assert log.batches_since_base() == 0 and {tuple(r) for r in log.latest(["key"]).collect()} == expected
