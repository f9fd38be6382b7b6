"""Choosing a model by later views, messages from models and forecasts, and tenants kept apart."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from conftest import root
from habitcast.operators import als
from habitcast.plans import products, serving
from habitcast.session import Stage


def popular_hits_by_force(train, test, k):
    order = [i for i, _ in sorted(Counter(i for _, i in train).items(), key=lambda x: (-x[1], x[0].encode()))]
    seen, out = {}, set()
    for user, item in train:
        seen.setdefault(user, set()).add(item)
    for user, item in test:
        if user in seen and item not in seen[user] and item in [i for i in order if i not in seen[user]][:k]:
            out.add(user)
    return out


@pytest.mark.parametrize("k", [1, 4, 10])
def test_most_viewed_products_as_baseline(spark, k):
    draw = random.Random(k)
    views = [(f"u{draw.randrange(30)}", f"p{int(draw.random() ** 2 * 25)}", i % 5 == 0) for i in range(600)]
    views += [("all", f"p{i}", False) for i in range(24)] + [("all", "p24", True), ("new", "p1", True), ("u1", "unseen", True)]
    table = spark.createDataFrame([(str(i), *v) for i, v in enumerate(views)], "row_key string, userid string, productid string, test boolean")
    train, seen, test = products._holdout(table, F.col("test"), Stage(spark, "case"))
    found = {r["user"] for r in products._popular_hits(train, seen, test, k).collect()}
    assert found == popular_hits_by_force([v[:2] for v in views if not v[2]], [v[:2] for v in views if v[2]], k)


def test_best_setting_is_trained_on_all_views_and_saved(spark, tmp_folder):
    """Two groups of users share tastes: later views go to products that their own group viewed."""
    draw, rows = random.Random(3), []
    for u in range(40):
        for i in draw.sample(range(12), 9):
            early = len([r for r in rows if r[1] == f"u{u}"]) < 6
            rows.append((f"{u}-{i}", f"u{u}", f"p{i + 12 * (u % 2)}", products.TEST_FROM + timedelta(days=-3 if early else 1)))
    rows += [(f"x{i}", "late", "only later", products.TEST_FROM) for i in range(2)] + [("n", None, "p1", None)]
    spark.createDataFrame(rows, "row_key string, userid string, productid string, viewed_at timestamp").write.parquet(
        f"{tmp_folder}/product_view_log.parquet")
    settings = (("explicit", 0.01), ("implicit", 0.1))
    found = products.tune_product_model(spark, tmp_folder, f"{tmp_folder}/model", settings=settings, k=6).collect()
    assert [(r["feedback"], r["regularisation"], r["n_users"]) for r in found] == [(*s, 40) for s in settings]
    assert [r["chosen"] for r in found].count(True) == 1
    assert next(r["hit_rate"] for r in found if r["chosen"]) == max(r["hit_rate"] for r in found)
    assert found[1]["hit_rate"] >= found[1]["baseline_hit_rate"]
    saved = als.FactorModel.load(spark, f"{tmp_folder}/model")
    assert saved.factors("item").where("id = 'only later'").count() == 1  # trained on later views too


def test_messages(spark):
    source = root("sf0.001")
    found = serving.plan_user_messages(spark, source).cache()
    assert found.count() == found.select("enterpriseid", "userid").distinct().count() > 0
    steps = found.where("send_at is not null").select(
        ((F.unix_seconds("send_at") - int(serving.AS_OF.timestamp())) / 900).alias("step"))
    assert not steps.isEmpty() and steps.where("step < 0 or step > 199 or step <> floor(step)").isEmpty()
    viewed = spark.read.parquet(f"{source}/product_page_views.parquet").select("userid", "productid")
    assert found.join(viewed, ["userid", "productid"], "left_semi").isEmpty()
    assert not found.where("productid is not null").isEmpty() and found.where("(productid is null) <> (score is null)").isEmpty()
