"""Recommending from a stored model: newcomers, unchanged users, and lists replaced user by user."""

from datetime import timedelta

from habitcast.operators import als
from habitcast.plans import products

VIEWS = "row_key string, userid string, productid string, viewed_at timestamp"


def test_recommend_from_a_stored_model(spark, tmp_folder):
    before, after = products.TEST_FROM - timedelta(days=2), products.TEST_FROM + timedelta(days=1)
    rows = [(f"{u}-{i}", f"u{u}", f"p{i}", before) for u in range(8) for i in range(8) if (u + i) % 2 and (u + 3 * i) % 5]
    later = [("n1", "u1", "p1", after), ("n2", "newcomer", "p2", after), ("n2", "newcomer", "p2", after),
             ("n3", "newcomer", "unknown", after), ("n4", "lost", "unknown", after), ("n5", None, "p1", after)]
    later += [(f"a{i}", "all", f"p{i}", after) for i in range(8)]
    more = [("m1", "newcomer", "p5", after), ("m2", "u2", "p0", after)]
    for name, views in (("first", rows + later), ("second", rows + later + more)):
        spark.createDataFrame(views, VIEWS).write.parquet(f"{tmp_folder}/{name}/product_view_log.parquet")
    model, sink = f"{tmp_folder}/model", f"{tmp_folder}/lists"

    first = products.recommend_from_stored_model(spark, f"{tmp_folder}/first", model, sink).collect()
    assert {(r["userid"], r["is_new"]) for r in first} == {("u1", False), ("newcomer", True)}
    known = {r["id"] for r in als.FactorModel.load(spark, model).item_vectors.collect()}
    for user in ("u1", "newcomer"):
        own = sorted((r for r in first if r["userid"] == user), key=lambda r: r["rank"])
        viewed = {i for _, u, i, _ in rows + later if u == user}
        assert {r["productid"] for r in own} == known - viewed and [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert [r["score"] for r in own] == sorted((r["score"] for r in own), reverse=True)

    since = products.TEST_FROM + timedelta(hours=1)
    second = products.recommend_to_active_users(spark, f"{tmp_folder}/second", model, sink, since).collect()
    assert {r["userid"] for r in second} == {"u1", "u2", "newcomer"}
    unchanged = [[(r["rank"], r["productid"], round(r["score"], 9)) for r in sorted(run, key=lambda r: r["rank"]) if r["userid"] == "u1"]
                 for run in (first, second)]
    assert unchanged[0] == unchanged[1]
    stored = {r["userid"]: r["products"] for r in products.recommendation_log(spark, sink).rows("userid string").collect()}
    assert stored.keys() == {"u1", "u2", "newcomer", "all"} and not stored["all"]
    assert "p5" not in {p["productid"] for p in stored["newcomer"]}
