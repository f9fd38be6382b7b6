"""Matrix factorisation and per-user forecasting, checked against brute force and known answers."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from conftest import root
from habitcast.operators import als
from habitcast.plans import products


def _planted(rank=2, users=30, items=20, seed=3):
    rng = np.random.default_rng(seed)
    u, v = rng.normal(size=(users, rank)), rng.normal(size=(items, rank))
    return [(f"u{i}", f"i{j}", float(u[i] @ v[j])) for i in range(users) for j in range(items)], rng


def test_explicit_fit_recovers_a_planted_low_rank_matrix(spark):
    rows, rng = _planted()
    held = set(rng.choice(len(rows), size=len(rows) // 5, replace=False).tolist())
    train = spark.createDataFrame([r for k, r in enumerate(rows) if k not in held], "user string, item string, rating double")
    model, coded = als.fit_als(train, rank=4, max_iter=10, reg=0.01)
    test = spark.createDataFrame([rows[k] for k in held], "user string, item string, rating double")
    scored = model.score_pairs(test).collect()
    err = np.mean([(r.rating - r.score) ** 2 for r in scored])
    base = np.var([r.rating for r in scored])
    assert len(scored) == len(held)
    assert err < 0.1 * base
    # a score is the dot product of the two published factor vectors
    f = {(r.side, r.id): np.array(r.features) for r in model.factors("user").select(F.lit("user").alias("side"), "*")
         .unionByName(model.factors("item").select(F.lit("item").alias("side"), "*")).collect()}
    r = scored[0]
    assert abs(float(f[("user", r.user)] @ f[("item", r.item)]) - r.score) < 1e-5


def test_unknown_ids_are_dropped_and_repeats_are_weighted(spark):
    ratings = spark.createDataFrame([("a", "x", 1.0), ("a", "x", 1.0), ("b", "y", 1.0), ("b", "x", 1.0)],
                                    "user string, item string, rating double")
    model, coded = als.fit_als(ratings, rank=2, max_iter=5)
    assert {(r.user, r.item, r.n) for r in coded.collect()} == {("a", "x", 2), ("b", "y", 1), ("b", "x", 1)}
    pairs = spark.createDataFrame([("a", "y"), ("zz", "x"), ("a", "nope")], "user string, item string")
    assert [(r.user, r.item) for r in model.score_pairs(pairs).collect()] == [("a", "y")]


def test_implicit_model_separates_taste_groups_and_top_k_skips_seen(spark):
    # two made-up groups of users viewing disjoint products; each user skips one product of their group
    rows = []
    for g in range(2):
        for u in range(8):
            for p in range(6):
                if p != u % 6:
                    rows.append((f"g{g}u{u}", f"g{g}p{p}", 1.0 + (u + p) % 3))
    ratings = spark.createDataFrame(rows, "user string, item string, rating double")
    model, coded = als.fit_als(ratings, rank=2, max_iter=10, implicit=True, alpha=1.0)
    top = als.recommend_unseen(model, coded, k=3).collect()
    seen = {(u, i) for u, i, _ in rows}
    assert not any((r.user, r.item) in seen for r in top)
    best = {r.user: r.item for r in top if r.rank == 1}
    assert all(best[u].startswith(u[:2]) for u in best)
    per_user = {}
    for r in top:
        per_user.setdefault(r.user, []).append((r.rank, r.score))
    for ranks in per_user.values():
        scores = [s for _, s in sorted(ranks)]
        assert scores == sorted(scores, reverse=True)


def test_recommend_products_keeps_every_view(spark):
    views = spark.read.parquet(root("sf0.001") + "/product_page_views.parquet")
    out = products.recommend_products(spark, root("sf0.001"), sink=None).collect()
    stored = views.dropDuplicates(["row_key"]).where("userid is not null and productid is not null")
    want = sorted((r.userid, r.productid) for r in stored.collect())
    assert sorted((r.userid, r.productid) for r in out) == want
    assert all(abs(r.score - 1.0) < 0.05 for r in out)
    assert len({r.row_key for r in out}) == len(out)


def test_training_error_weights_repeats(spark):
    scored = spark.createDataFrame([(2, 2.0, 2.0, 0.5), (1, 1.0, 1.0, 1.0)], "n long, s double, s2 double, score double")
    k2 = products.training_mse(scored).first()
    once = products.training_mse(scored, each_view_once=True).first()
    assert (k2.n, round(k2.mse, 12)) == (5, 0.2)
    assert (once.n, round(once.mse, 12)) == (3, round(1 / 6, 12))


def test_saved_model_scores_like_the_original(spark, tmp_folder):
    out = products.save_and_reload_product_model(spark, root("sf0.001"), path=tmp_folder + "/m").collect()
    assert out and all(abs(r.score_saved - r.score_loaded) <= 1e-6 * abs(r.score_saved) for r in out)
    with pytest.raises(FileExistsError):
        products.save_and_reload_product_model(spark, root("sf0.001"), path=tmp_folder + "/m")


def test_literal_error_join_matches_the_pair_sums(spark):
    from habitcast.operators.evaluate import join_predictions, mean_squared_error

    ratings = spark.createDataFrame([("u1", "p1", 1.0), ("u1", "p1", 1.0), ("u2", "p1", 1.0)],
                                    "user string, item string, rating double")
    predictions = spark.createDataFrame([("u1", "p1", 0.5), ("u1", "p1", 0.5), ("u2", "p1", 1.0)],
                                        "user string, item string, score double")
    row = mean_squared_error(join_predictions(ratings, predictions)).first()
    assert (row.n, round(row.mse, 12)) == (5, 0.2)


@pytest.mark.parametrize("block_rows", [100_000, 4])
def test_top_k_equals_brute_force_over_factors(spark, block_rows):
    """Also with several blocks of users and items, equal scores, and a user who rated everything."""
    rows, _ = _planted(rank=2, users=12, items=9, seed=5)
    kept = [(u, i, abs(r)) for u, i, r in rows if u == "u3" or (int(u[1:]) + int(i[1:])) % 3 != 0]
    ratings = spark.createDataFrame(kept, "user string, item string, rating double")
    model, coded = als.fit_als(ratings, rank=3, max_iter=4, implicit=True)
    twin = model.item_vectors.where("id = 'i4'").select(F.lit("i4 twin").alias("id"), (F.col("code") + 1000).alias("code"), *als.factor_cols(3))
    model.item_vectors = model.item_vectors.unionByName(twin)
    found = als.recommend_unseen(model, coded, k=4, block_rows=block_rows).collect()
    top = {(r.user, r.rank): (r.item, r.score) for r in found}
    users = {r[0]: np.array(r[2:]) for r in model.user_vectors.collect()}
    items = {r[0]: np.array(r[2:]) for r in model.item_vectors.collect()}
    seen = {(u, i) for u, i, _ in kept}
    want = {}
    for user, vector in users.items():
        best = sorted((-round(float(vector @ items[i]), 9), i) for i in items if (user, i) not in seen)[:4]
        want |= {(user, rank): (item, -score) for rank, (score, item) in enumerate(best, start=1)}
    assert len(found) == len(top) and top.keys() == want.keys()
    assert all(top[key][0] == want[key][0] and abs(top[key][1] - want[key][1]) < 1e-6 for key in want)


def test_top_k_stops_at_items_too_short_to_matter():
    """Few long item vectors before many short ones: the short ones are never scored."""
    rng = np.random.default_rng(4)
    vectors, matrix = rng.random((2_000, 2)) + 0.5, (rng.random((50_000, 2)) + 0.5) * 1e-3
    matrix[:40] *= 1e3
    users = pa.table({"id": [f"u{j}" for j in range(2_000)], "f0": vectors[:, 0], "f1": vectors[:, 1],
                      "seen": pa.array([[0, 1]] * 2_000, pa.list_(pa.int32())), "least": np.full(2_000, -np.inf)})
    items = pa.table({"item": [f"i{j:05}" for j in range(50_000)], "code": np.arange(50_000, dtype=np.int32),
                      "f0": matrix[:, 0], "f1": matrix[:, 1]})
    tracemalloc.start()
    top = als._best_of_block(3, 2)(users, items)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    scores = vectors @ matrix[2:40].T
    want = [f"i{j + 2:05}" for j in np.argsort(-scores, axis=1)[:, :3].ravel()]
    assert top["item"].to_pylist() == want and peak < 32_000_000


def test_users_fitted_later_equal_the_training_rule(spark):
    """A brute-force solution of each user's own system, with the item vectors held."""
    rows, _ = _planted(rank=2, users=10, items=8, seed=9)
    old = [(u, i, 1.0 + int(i[1:]) % 3) for u, i, r in rows if r > 0]
    model, _ = als.fit_als(spark.createDataFrame(old, "user string, item string, rating double"), rank=3, max_iter=3, implicit=True)
    new = [("newcomer", "i1", 2.0), ("newcomer", "i2", 1.0), ("newcomer", "unknown", 5.0), ("u1", "i3", 1.0), ("lost", "unknown", 1.0)]
    for bound in (500_000, 0):
        vectors, _ = als.fit_new_users(model, spark.createDataFrame(new, "user string, item string, rating double"), bound)
        found = {r[0]: np.array(r[1:]) for r in vectors.collect()}
        assert found.keys() == {"newcomer", "u1"}
        items = {r[0]: np.array(r[2:]) for r in model.item_vectors.collect()}
        gram = sum(np.outer(y, y) for y in items.values())
        for user, vector in found.items():
            own = [(items[i], r) for u, i, r in new if u == user and i in items]
            a = gram + sum(r * np.outer(y, y) for y, r in own) + 0.01 * len(own) * np.eye(3)
            assert np.allclose(vector, np.linalg.solve(a, sum((1 + r) * y for y, r in own)))


def test_only_ids_that_span_parts_keep_partial_sums():
    rng = np.random.default_rng(6)
    codes, totals = np.array([1, 1, 2, 2, 2, 3]), np.array([2.0, 2, 3, 3, 3, 5])
    vectors, weights = rng.random((6, 2)), np.ones((6, 3))
    rows = als._normal_rows(weights, vectors, totals)
    found = pa.Table.from_batches(als._part_solver("u", 2, 0.1, None)((codes[s], rows[s]) for s in (slice(0, 3), slice(3, 6))))
    assert {r["u"]: r["sums"] is None for r in found.to_pylist()} == {1: True, 2: True, 3: False}
    y = vectors[2:5]
    second = next(r for r in found.to_pylist() if r["u"] == 2)
    assert np.allclose([second["f0"], second["f1"]], np.linalg.solve(y.T @ y + 0.3 * np.eye(2), y.sum(axis=0)))


def test_pairs_are_sent_in_batches_by_rows_and_the_setting_is_restored(spark, monkeypatch):
    key, seen = "spark.sql.execution.arrow.maxBytesPerBatch", []
    put = als.Stage.put

    def watched(stage, df, label):
        if label in ("u_factors", "i_factors"):
            seen.append(spark.conf.get(key, None))
        return put(stage, df, label)

    monkeypatch.setattr(als.Stage, "put", watched)
    before = spark.conf.get(key, None)
    als.fit_als(spark.createDataFrame([("a", "x", 1.0), ("b", "x", 1.0)], "user string, item string, rating double"), rank=2, max_iter=1)
    assert seen == [str(2**31 - 1)] * 2 and spark.conf.get(key, None) == before


def test_shuffled_factor_path_equals_broadcast_path(spark):
    rows, _ = _planted(rank=2, users=15, items=10, seed=11)
    ratings = spark.createDataFrame(rows, "user string, item string, rating double")
    small, coded = als.fit_als(ratings, rank=3, max_iter=4, num_partitions=3)
    large, _ = als.fit_als(ratings, rank=3, max_iter=4, num_partitions=3, max_broadcast_rows=0)
    a = {(r.user, r.item): r.score for r in small.score_pairs(coded.select("user", "item")).collect()}
    b = {(r.user, r.item): r.score for r in large.score_pairs(coded.select("user", "item")).collect()}
    assert a.keys() == b.keys() and all(abs(a[k] - b[k]) < 1e-9 for k in a)


@pytest.mark.parametrize("bound", [500_000, 0])
def test_items_with_one_user_are_trained_as_one_with_the_same_result(spark, monkeypatch, bound):
    """Many items that a single user rated, as exact times are, against plain alternating least squares."""
    rank, reg, sizes = 3, 0.05, {}
    put = als.Stage.put

    def watched(stage, df, label):
        table = put(stage, df, label)
        sizes.setdefault(label, table.count())
        return table

    monkeypatch.setattr(als.Stage, "put", watched)
    rows = [(f"u{u}", f"own {u} {i}", 1.0) for u in range(6) for i in range(20)] + [("u2", "own 2 0", 1.0), ("u3", "rated low", 0.5)]
    rows += [(f"u{u}", f"shared {i}", 1.0 + i) for u in range(6) for i in range(4) if (u + i) % 3]
    ratings = spark.createDataFrame(rows, "user string, item string, rating double")
    model, coded = als.fit_als(ratings, rank=rank, max_iter=3, reg=reg, num_partitions=2, max_broadcast_rows=bound)
    pairs = [(r.u, r.i, r.wg, r.wb) for r in coded.collect()]
    # one pair for each user and weight, besides those of shared items
    assert len(pairs) == 137 and sizes["by_user"] == sizes["by_item"] == 6 + 2 + 16

    def solved(vectors, own, other):
        found = {}
        for code in {p[own] for p in pairs}:
            a, b = np.zeros((rank, rank)), np.zeros(rank)
            for p in pairs:
                if p[own] == code:
                    y = vectors[p[other]]
                    a += p[2] * (np.outer(y, y) + reg * np.eye(rank))
                    b += p[3] * y
            found[code] = np.linalg.solve(a, b)
        return found

    codes = spark.createDataFrame([(i,) for i in {p[1] for p in pairs}], "i int")
    items = {r[0]: np.array(r[1:]) for r in als._init_factors(codes, "i", rank, 42).collect()}
    for _ in range(3):
        users = solved(items, 0, 1)
        items = solved(users, 1, 0)
    for table, want in ((model.user_vectors, users), (model.item_vectors, items)):
        found = {r[1]: np.array(r[2:]) for r in table.collect()}
        assert found.keys() == want.keys() and table.count() == len(want)
        assert all(np.allclose(found[code], want[code], atol=1e-8) for code in want)


def test_a_hot_user_is_split_over_parts(spark):
    """One user holds half of all pairs; still no part holds more than twice the mean."""
    from pyspark.sql import functions as F

    half = 20_000
    hot = spark.range(half).select(F.lit(0).alias("u"), F.col("id").cast("int").alias("i"))
    rest = spark.range(half).select((F.col("id") % 5_000 + 1).cast("int").alias("u"), (F.col("id") % 977).cast("int").alias("i"))
    pairs = hot.union(rest).select("u", "i", *[F.lit(1.0).alias(c) for c in als.WEIGHTS])
    for by, other in (("u", "i"), ("i", "u")):
        sizes = [r["count"] for r in als.spread_pairs(pairs, by, other, 10).groupBy("part").count().collect()]
        assert sum(sizes) == 2 * half and max(sizes) <= 2 * (2 * half / 10)
