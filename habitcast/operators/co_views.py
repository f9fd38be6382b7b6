"""Items that share most of their users: an exact similarity join over view pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitcast.functions.keys import encode_ids
from habitcast.operators.aggregates import global_rank
from habitcast.session import Stage


def _best(df: DataFrame, groups: list[str], order: list, n: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*groups).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def co_viewed(pairs: DataFrame, k: int = 10, busy: int = 1_000) -> DataFrame:
    """For every item, the ``k`` items most similar by shared users: ``(item, rank, other, n_both, similarity)``.

    ``pairs`` holds distinct ``(user, item)``. Similarity is the number of users of both items over
    the users of either; ties go to the smaller id in byte order. Items that share no user with
    another have no row.

    Users of up to ``busy`` items give one row for each pair of their items, which are counted. A
    user with more items would give a row for nearly every pair there is, so those users are not
    paired up. Each item keeps a list of them instead, its crowd, and items of equal crowds are taken
    together. Among all items that share a given number of busy users with an item, those with the
    fewest users are the most similar, so the first ``k + 1`` of them are all that can matter. All
    users count in full.

    Items are numbered in order of their ids, so pairs are counted and ranked by numbers alone.
    """
    spark = pairs.sparkSession
    stage = Stage(spark, "co-viewed")
    codes = stage.put(global_rank(pairs.select("item").distinct(), [F.asc("item")], "code"), "codes")
    coded = pairs.join(codes, "item").select("user", "code")
    wide = coded.groupBy("user").agg((F.count("*") > busy).alias("busy"))
    views = stage.put(coded.join(wide, "user"), "views")
    busy_users = encode_ids(views.where("busy"), "user", "busy_code")
    crowds = views.where("busy").join(busy_users, "user").groupBy("code").agg(F.array_sort(F.collect_list("busy_code")).alias("crowd"))
    items = stage.put(views.groupBy("code").agg(F.count("*").alias("n")).join(crowds, "code", "left")
                      .select("code", "n", F.coalesce("crowd", F.array().cast("array<int>")).alias("crowd")), "items")

    def side(name: str) -> DataFrame:
        return items.select(*[F.col(c).alias(f"{name}_{c}") for c in items.columns])

    few = views.where("not busy").select("user", "code")
    met = (few.select("user", F.col("code").alias("a_code")).join(few.select("user", F.col("code").alias("b_code")), "user")
           .where("a_code < b_code").groupBy("a_code", "b_code").agg(F.count("*").alias("n_few")))
    counted = met.join(side("a"), "a_code").join(side("b"), "b_code").withColumn(
        "n_both", F.col("n_few") + F.size(F.array_intersect("a_crowd", "b_crowd")))
    columns = ["code", "other", "n_both", "n", "other_n"]
    ways = [[F.col(c).alias(name) for c, name in zip(way, columns)] for way in (
        ("a_code", "b_code", "n_both", "a_n", "b_n"), ("b_code", "a_code", "n_both", "b_n", "a_n"))]
    counted = counted.select(F.inline(F.array(*[F.struct(*way) for way in ways])))

    crowded = items.where(F.size("crowd") > 0)
    first = _best(crowded, ["crowd"], [F.asc("n"), F.asc("code")], k + 1).drop("rank")
    kinds = first.select("crowd").distinct()
    one, two = (kinds.select(F.col("crowd").alias(c), F.explode("crowd").alias("busy_code")) for c in ("crowd", "other_crowd"))
    shared = one.join(two, "busy_code").groupBy("crowd", "other_crowd").agg(F.count("*").alias("n_both"))
    near = _best(shared.join(first.select(F.col("crowd").alias("other_crowd"), F.col("code").alias("other"),
                                          F.col("n").alias("other_n")), "other_crowd"),
                 ["crowd", "n_both"], [F.asc("other_n"), F.asc("other")], k + 1).select("crowd", "n_both", "other", "other_n")
    through_crowd = crowded.join(near, "crowd").where("code <> other").select(*columns)

    similarity = F.col("n_both") / (F.col("n") + F.col("other_n") - F.col("n_both"))
    order = [F.desc("similarity"), F.asc("other")]
    # a pair found both ways has its full count in ``counted``, which is never the smaller one; if it is
    # not among the best there, its smaller count cannot be among the best of all either
    found = _best(counted.withColumn("similarity", similarity), ["code"], order, k).select(*columns).union(through_crowd)
    found = found.groupBy("code", "other", "n", "other_n").agg(F.max("n_both").alias("n_both"))
    best = _best(found.withColumn("similarity", similarity), ["code"], order, k)
    others = codes.select(F.col("code").alias("other"), F.col("item").alias("other_item"))
    return best.join(codes, "code").join(others, "other").select(
        "item", F.col("rank").cast("int"), F.col("other_item").alias("other"), "n_both", "similarity")
