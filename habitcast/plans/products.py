"""Product jobs: how much each user likes each product, from product page views.

Every job here is ``job(spark, root, ...)``: it reads its tables from folder ``root`` and returns
a lazy (or staged) DataFrame of its result. Jobs that write a result table take the sink as a
parameter.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitcast.functions.keys import content_row_key, encode_ids, random_row_key
from habitcast.operators import als
from habitcast.operators.aggregates import global_rank
from habitcast.operators.cleaning import distinct_rows
from habitcast.operators.co_views import co_viewed
from habitcast.operators.ratings import product_ratings
from habitcast.operators.series import utc
from habitcast.plans.sql_fragments import VIEWS_CTE, cells_to_rows_sql
from habitcast.session import Stage, ensure_utc, path_exists
from habitcast.sources.cells import cells_to_rows, latest_cells, rows_to_cells
from habitcast.sources.changelog import ChangeLog, newest
from habitcast.sources.sinks import Target, report, write_table
from habitcast.sources.tables import Store, read_input, require_input

PRODUCT_TABLE = "product_recommendations"
RANK, MAX_ITER, REG, SEED = 10, 10, 0.01, 42
TEST_FROM = utc("2026-03-23T00:00:00Z")
SETTINGS = (("explicit", 0.01), ("explicit", 0.1), ("implicit", 0.01), ("implicit", 0.1))


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_input(spark, root, "product_page_views")


def _guarded(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read an input table, stopping with a message when it is missing or empty."""
    ensure_utc(spark)
    return require_input(spark, root, name)


def _view_rows(views: DataFrame) -> DataFrame:
    """Stored views with a product: one row per row key."""
    return distinct_rows(views.select("row_key", "userid", "productid").where(F.col("productid").isNotNull()))


# ---------------------------------------------------------------------------------------------
# Product analytics


def product_view_counts(spark: SparkSession, root: str) -> DataFrame:
    """Views (distinct row keys) and distinct viewers per product."""
    return _view_rows(_views(spark, root)).groupBy("productid").agg(
        F.count("*").alias("n_views"), F.count_distinct("userid").alias("n_viewers")
    )


def top_products(spark: SparkSession, root: str, n: int = 100) -> DataFrame:
    """The ``n`` most-viewed products, ties by product id; a distributed top-n, no full sort."""
    counts = _view_rows(_views(spark, root)).groupBy("productid").agg(F.count("*").alias("n_views"))
    order = [F.desc("n_views"), F.asc("productid")]
    top = counts.orderBy(*order).limit(n)
    # numbering the at most n winners in one task is bounded by n
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "productid", "n_views")


def approx_product_viewers(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Exact views and HyperLogLog++-estimated distinct viewers per product.

    The sketch is merged across partitions, so each product costs a fixed-size register set in
    the shuffle however many viewers it has; duplicates never raise the estimate.
    """
    return _view_rows(_views(spark, root)).groupBy("productid").agg(
        F.count("*").alias("n_views"), F.approx_count_distinct("userid", rsd).alias("approx_viewers")
    )


def pair_view_multiplicity(spark: SparkSession, root: str) -> DataFrame:
    """How often each user viewed each product (``k``), over stored views with both ids."""
    return product_ratings(_views(spark, root)).groupBy(
        F.col("user").alias("userid"), F.col("item").alias("productid")
    ).agg(F.count("*").alias("k"))


def co_viewed_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """For each product, the ``k`` products that share most of its viewers, for "also viewed" lists."""
    pairs = product_ratings(_views(spark, root)).select("user", "item").distinct()
    return co_viewed(pairs, k).select(
        F.col("item").alias("productid"), "rank", F.col("other").alias("other_productid"), "n_both", "similarity")


def product_ratings_table(spark: SparkSession, root: str) -> DataFrame:
    """Ratings ``(user, item, rating = 1.0)``, one per stored view with both ids."""
    return product_ratings(_views(spark, root))


def encode_user_ids(spark: SparkSession, root: str) -> DataFrame:
    """Collision-free int codes for every distinct viewing user id."""
    return encode_ids(_views(spark, root), "userid")


def encode_product_ids(spark: SparkSession, root: str) -> DataFrame:
    """Collision-free int codes for every distinct viewed product id."""
    return encode_ids(_views(spark, root), "productid")


def content_row_keys(spark: SparkSession, root: str) -> DataFrame:
    """Stable content-derived row keys of every distinct (userid, productid) pair."""
    pairs = _views(spark, root).select("userid", "productid").where(
        F.col("userid").isNotNull() & F.col("productid").isNotNull()
    ).distinct()
    return pairs.select("userid", "productid", content_row_key("userid", "productid").alias("row_key"))


# ---------------------------------------------------------------------------------------------
# Cells


def latest_view_cells(spark: SparkSession, root: str) -> DataFrame:
    """The current version of every cell of the product-view cell table."""
    return latest_cells(read_input(spark, root, "view_cells"))


def view_cells_to_rows(spark: SparkSession, root: str) -> DataFrame:
    """Flat view rows ``(row_key, userid, productid)`` from the 'info' cells."""
    return cells_to_rows(read_input(spark, root, "view_cells"), ["userid", "productid"])


def views_to_cells(spark: SparkSession, root: str, family: str = "info", version: int = 1) -> DataFrame:
    """Stored views in the cell layout, one cell per non-null field."""
    return rows_to_cells(distinct_rows(_views(spark, root)), ["userid", "productid"], family, version)


# ---------------------------------------------------------------------------------------------
# Recommendation jobs


def _train_explicit(ratings: DataFrame):
    return als.fit_als(ratings, rank=RANK, max_iter=MAX_ITER, reg=REG, implicit=False, seed=SEED)


def training_mse(scored: DataFrame, each_view_once: bool = False) -> DataFrame:
    """Training error from scored pairs ``(n, s, s2, score)``.

    By default every rating is joined with the prediction of every rating of its pair, so a pair
    rated k times weighs k^2 (``n`` is then the sum of k^2); ``each_view_once`` weighs each rating
    once. Computed from per-pair sums, without materialising the k x k join.
    """
    sq = F.col("s2") - 2 * F.col("score") * F.col("s") + F.col("n") * F.col("score") ** 2
    if each_view_once:
        return scored.agg((F.sum(sq) / F.sum("n")).alias("mse"), F.sum("n").cast("long").alias("n"))
    return scored.agg((F.sum(F.col("n") * sq) / F.sum(F.col("n") ** 2)).alias("mse"),
                      F.sum(F.col("n") * F.col("n")).cast("long").alias("n"))


def _score_views(views: DataFrame, job: str, sink: str | None, distinct: bool, mode: str) -> DataFrame:
    spark = views.sparkSession
    model, coded = _train_explicit(product_ratings(views))
    scored = als.score_coded_pairs(model, coded)
    mse = training_mse(scored, each_view_once=distinct).first()
    report(job, training_mse=mse["mse"], n=mse["n"])
    if distinct:
        rows = scored.select(content_row_key("user", "item").alias("row_key"), F.col("user").alias("userid"),
                             F.col("item").alias("productid"), "score")
    else:
        rows = scored.select(F.col("user").alias("userid"), F.col("item").alias("productid"), "score",
                             F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("_copy"))
        rows = rows.select(random_row_key().alias("row_key"), "userid", "productid", "score")
    # Staged once: random row keys are fixed before they are written and returned.
    result = Stage(spark, job).put(rows, "rows")
    if sink:
        write_table(result, sink, mode)
    return result


def recommend_products(spark: SparkSession, root: str | Store, sink: str | Target | None = PRODUCT_TABLE) -> DataFrame:
    """Score every stored view with an explicit model trained on all views; append the rows.

    One output row per view (a pair viewed k times appears k times with one score), each with a
    random ``P1-<uuid>`` row key. The training error and its row count go to the job log.
    """
    return _score_views(_guarded(spark, root, "product_page_views"), "recommend_products", sink, False, "append")


def recommend_products_distinct(spark: SparkSession, root: str, sink: str | Target | None = PRODUCT_TABLE) -> DataFrame:
    """Rerun-safe scoring: one row per distinct viewed pair with a content row key; overwrite."""
    return _score_views(_guarded(spark, root, "product_page_views"), "recommend_products_distinct", sink,
                        True, "overwrite")


def recommend_products_from_cells(spark: SparkSession, root: str, sink: str | None = PRODUCT_TABLE) -> DataFrame:
    """The product scoring job reading views from the wide-column cell table."""
    cells = _guarded(spark, root, "view_cells")
    views = cells_to_rows(cells, ["userid", "productid"])
    return _score_views(views, "recommend_products_from_cells", sink, False, "append")


def product_training_mse(spark: SparkSession, root: str) -> DataFrame:
    """Training error of the product model with repeated views multiplying (k^2 per pair)."""
    model, coded = _train_explicit(product_ratings(_views(spark, root)))
    return training_mse(als.score_coded_pairs(model, coded))


def _view_count_ratings(views: DataFrame) -> DataFrame:
    """Implicit ratings: one row per distinct viewed pair, rating = its number of views."""
    return product_ratings(views).groupBy("user", "item").agg(F.count("*").cast("double").alias("rating"))


def _train_implicit(ratings: DataFrame):
    return als.fit_als(ratings, rank=RANK, max_iter=MAX_ITER, reg=REG, implicit=True, alpha=1.0, seed=SEED)


def recommend_products_implicit(spark: SparkSession, root: str, sink: str | None = PRODUCT_TABLE) -> DataFrame:
    """Implicit-feedback scoring of every distinct viewed pair; content row keys; overwrite."""
    views = _guarded(spark, root, "product_page_views")
    model, coded = _train_implicit(_view_count_ratings(views))
    scored = als.score_coded_pairs(model, coded)
    rows = scored.select(
        content_row_key("user", "item").alias("row_key"), F.col("user").alias("userid"),
        F.col("item").alias("productid"), F.col("s").cast("long").alias("view_count"), "score",
    )
    result = Stage(spark, "recommend_products_implicit").put(rows, "rows")
    if sink:
        write_table(result, sink, "overwrite")
    return result


def recommend_top_products_implicit(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Each user's ``k`` best products among those never viewed, by the implicit model."""
    model, coded = _train_implicit(_view_count_ratings(_views(spark, root)))
    top = als.recommend_unseen(model, coded, k)
    return top.select(F.col("user").alias("userid"), "rank", F.col("item").alias("productid"), "score")


def fit_product_factors(spark: SparkSession, root: str) -> DataFrame:
    """The explicit model's factor vectors: ``(side, id, features)`` for users and products."""
    model, _ = _train_explicit(product_ratings(_views(spark, root)))
    return model.factors("user").select(F.lit("user").alias("side"), "id", "features").unionByName(
        model.factors("item").select(F.lit("product").alias("side"), "id", "features"))


def score_candidate_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Score the distinct pairs of the view cell table with the model trained on flat views.

    Candidates with a user or product the model never saw are dropped (inner joins).
    """
    model, _ = _train_explicit(product_ratings(_views(spark, root)))
    candidates = cells_to_rows(read_input(spark, root, "view_cells"), ["userid", "productid"]).where(
        F.col("userid").isNotNull() & F.col("productid").isNotNull()
    ).select("userid", "productid").distinct()
    return model.score_pairs(candidates, "userid", "productid")


def save_and_reload_product_model(spark: SparkSession, root: str, path: str | None = None,
                                  overwrite: bool = False) -> DataFrame:
    """Save the explicit model with its id dictionaries, load it back and score with both copies."""
    model, coded = _train_explicit(product_ratings(_views(spark, root)))
    if path is None:
        stage = Stage(spark, "product_model")
        path = stage.root + "/model"
    model.save(path, overwrite=overwrite)
    loaded = als.FactorModel.load(spark, path)
    pairs = coded.select(F.col("user").alias("userid"), F.col("item").alias("productid"))
    saved = model.score_pairs(pairs, "userid", "productid", "score_saved")
    again = loaded.score_pairs(pairs, "userid", "productid", "score_loaded")
    return saved.join(again, ["userid", "productid"])


def _holdout(views: DataFrame, is_test: Column, stage: Stage) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split views into training views, the pairs viewed there, and test pairs of known users not viewed there."""
    train = stage.put(views.where(~is_test).select("row_key", "userid", "productid"), "train")
    pair = [F.col("userid").alias("user"), F.col("productid").alias("item")]
    seen = stage.put(train.select(*pair).distinct(), "seen")
    test = (views.where(is_test).select(*pair).distinct().join(seen, ["user", "item"], "left_anti")
            .join(seen.select("user").distinct(), "user", "left_semi"))
    return train, seen, stage.put(test, "test")


def _popular_hits(train: DataFrame, seen: DataFrame, test: DataFrame, k: int) -> DataFrame:
    """Test users with a test product among the ``k`` most-viewed training products new to them.

    A product is among them if fewer than ``k`` of the more popular ones are new to the user, that is
    if its overall rank less the number of viewed products before it is ``k`` at most.
    """
    views = train.groupBy(F.col("productid").alias("item")).agg(F.count("*").alias("views"))
    ranked = global_rank(views, [F.desc("views"), F.asc("item")], "popularity").select("item", "popularity")
    of_users = seen.join(test.select("user").distinct(), "user", "left_semi")
    both = of_users.withColumn("seen", F.lit(1)).unionByName(test.withColumn("seen", F.lit(0))).join(ranked, "item")
    before = F.sum("seen").over(Window.partitionBy("user").orderBy("popularity"))
    return both.withColumn("place", F.col("popularity") - before).where((F.col("seen") == 0) & (F.col("place") <= k)).select(
        "user").distinct()


def evaluate_product_holdout(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top-k hit rate of the implicit model on held-out views, against a popularity baseline.

    Views whose row key ends in hex digit 0 or 1 are held out; test pairs already viewed in
    training are removed; a test user needs a remaining test pair and a training view.
    """
    views = distinct_rows(_views(spark, root).where(F.col("userid").isNotNull() & F.col("productid").isNotNull()))
    train, seen, test = _holdout(views, F.lower(F.substring("row_key", -1, 1)).isin("0", "1"), Stage(spark, "holdout"))
    model, coded = _train_implicit(_view_count_ratings(train))
    test_users = test.select("user").distinct()
    top = als.recommend_unseen(model, coded, k, users=test_users)
    model_hits = top.join(test, ["user", "item"], "left_semi").select("user").distinct()
    n_users = test_users.agg(F.count("*").alias("n_users"))
    some = F.col("n_users") > 0
    return n_users.select(
        F.col("n_users").cast("long"),
        F.when(some, model_hits.agg(F.count("*")).scalar() / F.col("n_users")).alias("hit_rate"),
        F.when(some, _popular_hits(train, seen, test, k).agg(F.count("*")).scalar() / F.col("n_users")).alias("baseline_hit_rate"),
    )


def _train_setting(views: DataFrame, feedback: str, regularisation: float):
    implicit = feedback == "implicit"
    ratings = _view_count_ratings(views) if implicit else product_ratings(views)
    return als.fit_als(ratings, rank=RANK, max_iter=MAX_ITER, reg=regularisation, implicit=implicit, alpha=1.0, seed=SEED)


def tune_product_model(spark: SparkSession, root: str | Store, path: str | None = None, test_from: datetime = TEST_FROM,
                       settings: Sequence[tuple[str, float]] = SETTINGS, k: int = 10) -> DataFrame:
    """Compare model settings by how well each predicts later views, and train the best on all views.

    Views before ``test_from`` train. A test user has a training view and later views of products
    new to them; a hit is a test user with such a product among their top ``k``. The setting with
    most hits, the first of equals, is trained on all views and saved with its ids at ``path``.
    Returns one row per setting, with the hit rate of the most-viewed products for comparison.
    Rates are null where no user can be tested.
    """
    ensure_utc(spark)
    log = require_input(spark, root, "product_view_log").select("row_key", "userid", "productid", "viewed_at").dropna()
    stage = Stage(spark, "tune_product_model")
    views = stage.put(distinct_rows(log), "views")
    train, seen, test = _holdout(views, F.col("viewed_at") >= F.lit(test_from), stage)
    test_users = test.select("user").distinct()
    n_users, popular = test_users.count(), _popular_hits(train, seen, test, k).count()
    hits = []
    for feedback, regularisation in settings if n_users else ():
        model, coded = _train_setting(train, feedback, regularisation)
        top = als.recommend_unseen(model, coded, k, users=test_users)
        hits.append(top.join(test, ["user", "item"], "left_semi").select("user").distinct().count())
    best = hits.index(max(hits)) if hits else 0
    model, _ = _train_setting(views, *settings[best])
    model.save(path or stage.root + "/model")
    rows = [(feedback, regularisation, n_users, hits[i] / n_users if hits else None, popular / n_users if hits else None, i == best)
            for i, (feedback, regularisation) in enumerate(settings)]
    return spark.createDataFrame(rows, "feedback string, regularisation double, n_users long, hit_rate double, "
                                       "baseline_hit_rate double, chosen boolean")


def _dated_views(spark: SparkSession, root: str | Store) -> DataFrame:
    ensure_utc(spark)
    return distinct_rows(read_input(spark, root, "product_view_log").select("row_key", "userid", "productid", "viewed_at").dropna())


def store_product_model(spark: SparkSession, root: str | Store, path: str, until: datetime = TEST_FROM) -> None:
    """Train the implicit model on the views before ``until`` and save it with its ids at ``path``."""
    model, _ = _train_implicit(_view_count_ratings(_dated_views(spark, root).where(F.col("viewed_at") < F.lit(until))))
    model.save(path)


def recommendation_log(spark: SparkSession, path: str) -> ChangeLog:
    """The recommendations at ``path``: one row per user, whose list each run replaces as a whole."""
    return ChangeLog(spark, path, newest(["userid"]))


def recommend_to_active_users(spark: SparkSession, root: str | Store, path: str, sink: str, since: datetime = TEST_FROM,
                              k: int = 10) -> DataFrame:
    """Recommend unseen products to users with views since ``since``, from the model stored at ``path``.

    Nothing is trained again. Each user's factors are fitted to all their views of products that the
    model knows, so newcomers (``is_new``) get recommendations too. Their lists in the
    :func:`recommendation_log` at ``sink`` are replaced; those of other users stay. Users who have
    viewed no known product are left out, and those who have viewed all get an empty list there.
    """
    model = als.FactorModel.load(spark, path)
    views = _dated_views(spark, root)
    active = views.where(F.col("viewed_at") >= F.lit(since)).select("userid").distinct()
    users, seen = als.fit_new_users(model, _view_count_ratings(views.join(active, "userid", "left_semi")))
    top = als.best_unseen(users, model.item_vectors, seen.select("user", "i"), model.rank, k)
    known = model.user_vectors.select("id", F.lit(False).alias("is_new"))
    lists = top.groupBy(F.col("user").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", F.col("item").alias("productid"), "score"))).alias("products"))
    rows = users.select("id").join(lists, "id", "left").join(known, "id", "left").select(
        F.col("id").alias("userid"), F.coalesce("is_new", F.lit(True)).alias("is_new"), "products")
    log = recommendation_log(spark, sink)
    batch = log.next_batch_id()
    log.write_batch(rows, batch)
    written = spark.read.schema(rows.schema).parquet(f"{sink}/batch_id={batch}")
    return written.select("userid", "is_new", F.explode("products").alias("p")).select(
        "userid", "p.rank", "p.productid", "p.score", "is_new")


def recommend_from_stored_model(spark: SparkSession, root: str | Store, path: str | None = None,
                                sink: str | None = None) -> DataFrame:
    """Store a product model if ``path`` holds none yet, then recommend from it to users with newer views."""
    folder = Stage(spark, "stored_product_model").root
    path = path or folder + "/model"
    if not path_exists(spark, path + "/model/metadata/_SUCCESS"):
        store_product_model(spark, root, path)
    return recommend_to_active_users(spark, root, path, sink or folder + "/recommendations")


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name) for the jobs whose answer is fixed

_PRODUCT_ROWS = ("p AS (SELECT DISTINCT row_key, userid, productid FROM product_page_views "
                 "WHERE productid IS NOT NULL)")

PRODUCT_VIEW_COUNTS_SQL = (
    f"WITH {_PRODUCT_ROWS} SELECT productid, count(*) AS n_views, count(DISTINCT userid) AS n_viewers "
    "FROM p GROUP BY productid")

TOP_PRODUCTS_SQL = (
    f"WITH {_PRODUCT_ROWS}, c AS (SELECT productid, count(*) AS n_views FROM p GROUP BY productid) "
    "SELECT CAST(row_number() OVER (ORDER BY n_views DESC, productid) AS INTEGER) AS rank, productid, n_views "
    "FROM c QUALIFY rank <= 100")

PAIR_VIEW_MULTIPLICITY_SQL = (
    f"WITH {VIEWS_CTE} SELECT userid, productid, count(*) AS k FROM v GROUP BY userid, productid")

PRODUCT_RATINGS_SQL = f'WITH {VIEWS_CTE} SELECT userid AS "user", productid AS item, 1.0::DOUBLE AS rating FROM v'

LATEST_VIEW_CELLS_SQL = (
    "SELECT row_key, family, qualifier, max(version) AS version, arg_max(value, version) AS value "
    "FROM view_cells GROUP BY row_key, family, qualifier")

VIEW_CELLS_TO_ROWS_SQL = cells_to_rows_sql("view_cells", ["userid", "productid"])

CO_VIEWED_PRODUCTS_SQL = (
    f"WITH {VIEWS_CTE}, p AS (SELECT DISTINCT userid, productid FROM v), "
    "n AS (SELECT productid, count(*) AS n FROM p GROUP BY productid), "
    "b AS (SELECT p.productid, q.productid AS other_productid, count(*) AS n_both FROM p JOIN p q USING (userid) "
    "WHERE p.productid <> q.productid GROUP BY ALL), "
    "s AS (SELECT b.*, n_both / (n.n + m.n - n_both) AS similarity FROM b JOIN n USING (productid) "
    "JOIN n m ON m.productid = other_productid) "
    "SELECT productid, CAST(row_number() OVER (PARTITION BY productid ORDER BY similarity DESC, other_productid) "
    "AS INTEGER) AS rank, other_productid, n_both, similarity FROM s QUALIFY rank <= 10")

VIEWS_TO_CELLS_SQL = (
    "WITH d AS (SELECT DISTINCT * FROM product_page_views) "
    "SELECT row_key, 'info' AS family, 'userid' AS qualifier, 1::BIGINT AS version, encode(userid) AS value "
    "FROM d WHERE userid IS NOT NULL UNION ALL "
    "SELECT row_key, 'info', 'productid', 1::BIGINT, encode(productid) FROM d WHERE productid IS NOT NULL")
