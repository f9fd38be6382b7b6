"""Column functions: time parsing, tenant keys, row keys, id dictionaries, cells."""

from datetime import datetime

from pyspark.sql import functions as F

from habitcast.functions.keys import content_row_key, encode_ids, split_tenant_key, tenant_key
from habitcast.functions.times import parse_activity_time, utc_hour, utc_weekday
from habitcast.sources.cells import cells_to_rows, latest_cells, rows_to_cells


def test_parse_activity_time_accepts_only_the_layout(spark):
    cases = [
        ("Tue Aug 16 10:15:00 +0530 2016", datetime(2016, 8, 16, 4, 45)),
        ("Tue Feb 30 10:15:00 +0000 2016", None),
        ("Tue Aug 16 10:15:00 IST 2016", None),
        ("Sat Aug 6 10:15:00 +0530 2016", None),
        (" Tue Aug 16 10:15:00 +0530 2016", None),
        ("Tue Aug 16 10:15:00 +0530 2016 ", None),
        ("2016-08-16T10:15:00Z", None),
        ("1471322700000", None),
        ("junk", None),
        ("", None),
        (None, None),
        ("xyz Aug 16 10:15:00 -0800 2016", datetime(2016, 8, 16, 18, 15)),
    ]
    df = spark.createDataFrame([(c,) for c, _ in cases], "t string")
    got = [r[0] for r in df.select(parse_activity_time("t")).collect()]
    assert got == [e for _, e in cases]


def test_utc_calendar_parts(spark):
    df = spark.createDataFrame([(datetime(2026, 3, 2, 23, 59, 59),), (datetime(2026, 3, 8, 0, 0),)], "ts timestamp")
    rows = df.select(utc_weekday(F.col("ts")), utc_hour(F.col("ts"))).collect()
    assert [tuple(r) for r in rows] == [(1, 23), (7, 0)]


def test_tenant_keys_round_trip(spark):
    # made-up ids, including a '::' inside a user id and a tenant with ':'
    rows = [("e1", "u1"), ("e2", "u1"), ("e1", "a::b"), ("e1", None), ("e:x", "u1"), ("e1", " u\t"), ("e1", "")]
    df = spark.createDataFrame(rows, "e string, u string").withColumn("k", tenant_key("e", "u"))
    t, u = split_tenant_key("k")
    out = df.select("e", "u", "k", t.alias("t"), u.alias("s")).collect()
    keys = [r.k for r in out if r.k is not None]
    assert len(keys) == len(set(keys)) == 5
    for r in out:
        if r.k is None:
            assert r.t is None and r.s is None
        else:
            assert (r.t, r.s) == (r.e, r.u)
    assert [r.k for r in out if r.e == "e:x"] == [None]


def test_content_row_key_is_stable_and_unambiguous(spark):
    df = spark.createDataFrame([("a", "bc"), ("ab", "c"), ("a", "bc")], "x string, y string")
    keys = [r[0] for r in df.select(content_row_key("x", "y")).collect()]
    assert keys[0] == keys[2] and keys[0] != keys[1]
    assert all(k.startswith("P1-") and len(k) == 39 and k[11] == "-" for k in keys)
    again = df.repartition(3).select(content_row_key("x", "y")).collect()
    assert sorted(r[0] for r in again) == sorted(keys)


def test_encode_ids_is_collision_free_and_reversible(spark):
    # 'Aa' and 'BB' share a 32-bit string hash; the rest are odd ids
    ids = ["Aa", "BB", "12", "é", "", " 12", "12 ", None]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    d = encode_ids(df, "id", buckets=4).collect()
    codes = {r.id: r.code for r in d}
    assert set(codes) == {i for i in ids if i is not None}
    assert len(set(codes.values())) == len(codes)
    assert all(0 <= c < 2**31 for c in codes.values())


def test_cells_to_rows_newest_version_and_family(spark):
    # made-up cells; r3's value deliberately ends in bytes that are not UTF-8
    cells = spark.createDataFrame([
        ("r1", "info", "userid", 1, b"old"), ("r1", "info", "userid", 2, b"u1"),
        ("r1", "info", "productid", 1, b"p1"), ("r2", "info", "userid", 1, b"u2"),
        ("r2", "other", "productid", 1, b"p9"), ("r3", "info", "userid", 1, b"\xff\xfeA"),
    ], "row_key string, family string, qualifier string, version long, value binary")
    rows = {r.row_key: (r.userid, r.productid) for r in cells_to_rows(cells, ["userid", "productid"]).collect()}
    assert rows == {"r1": ("u1", "p1"), "r2": ("u2", None), "r3": ("��A", None)}
    latest = {(r.row_key, r.family, r.qualifier): (r.version, bytes(r.value)) for r in latest_cells(cells).collect()}
    assert latest[("r1", "info", "userid")] == (2, b"u1")
    assert len(latest) == 5


def test_rows_to_cells_round_trip(spark):
    # made-up ids with empty text, spaces and non-ASCII letters
    rows = spark.createDataFrame([("k1", "u1", "p1"), ("k2", "", None), ("k3", None, " é-p "), ("k4", None, None)],
                                 "row_key string, userid string, productid string")
    cells = rows_to_cells(rows, ["userid", "productid"])
    assert cells.count() == 4
    back = {r.row_key: (r.userid, r.productid) for r in cells_to_rows(cells, ["userid", "productid"]).collect()}
    assert back == {"k1": ("u1", "p1"), "k2": ("", None), "k3": (None, " é-p ")}
