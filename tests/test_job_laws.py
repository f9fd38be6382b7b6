"""Laws of the model jobs on small tables (their exact scores depend on the solver)."""

import re

from pyspark.sql import functions as F

from conftest import root
from habitcast.plans import forecasts, products


def test_implicit_scores_favour_viewed_pairs(spark):
    views = spark.read.parquet(root("sf0.001") + "/product_page_views.parquet")
    model, coded = products._train_implicit(products._view_count_ratings(views))
    viewed = coded.select("user", "item")
    users = coded.select("user").distinct()
    items = coded.select("item").distinct()
    unviewed = users.crossJoin(items).join(viewed, ["user", "item"], "left_anti")
    def mean(pairs):
        return model.score_pairs(pairs).agg(F.avg("score")).first()[0]

    assert mean(viewed) > mean(unviewed)
    out = products.recommend_products_implicit(spark, root("sf0.001"), sink=None)
    assert out.count() == viewed.count()
    assert out.agg(F.sum("view_count")).first()[0] == coded.agg(F.sum("s")).first()[0]


def test_forecast_rows_are_well_formed(spark, tmp_folder):
    out = forecasts.forecast_activity_times(spark, root("sf0.001"), sink=tmp_folder + "/f").collect()
    keys = forecasts.activity_series(spark, root("sf0.001")).select("enterpriseid", "userid").collect()
    assert sorted((r.enterpriseid, r.userid) for r in out) == sorted((r.enterpriseid, r.userid) for r in keys)
    stamp = r"2026-(03|04)-\d\dT\d\d:(00|15|30|45):00\.000Z"
    for r in out:
        assert r.score == 1.0 and r.row_key.startswith("P1-")
        if r.next_times:
            parts = r.next_times.split(",")
            assert all(re.fullmatch(stamp, p) for p in parts) and parts == sorted(set(parts))
            assert parts[0] >= "2026-03-30T00:00:00.000Z"
