"""Alternating least squares (matrix factorisation) as Spark jobs.

The model explains a rating of user ``u`` for item ``i`` by the dot product of two factor
vectors of length ``rank``. Training alternates between solving every user's vector with the
item vectors fixed and the reverse. Both half-steps are plain DataFrame work:

1. ratings are pre-aggregated once into one row per distinct (user, item) pair carrying the
   weights the normal equations need, so repeated ratings cost nothing extra and a very active
   user costs one row per distinct item, not one per rating;
2. the pairs are laid out twice, in order of user and in order of item, and cut into parts of equal
   size: an id with very many pairs spans several parts, all others lie in one;
3. a half-step looks up the other side's factors (broadcast when that side's row count is below a
   checked bound; otherwise each vector is sent once to each part that needs it), adds up every
   id's Gram matrix and right-hand side within its part in NumPy and solves the small
   ``rank x rank`` systems there; only the partial sums of the few ids that span parts are shuffled;
4. of the items that only one user rated (an exact time, for example), one stands for all that are rated
   alike, as their vectors are equal after every update;
5. new factors are written to the shared checkpoint folder after every update, which keeps each
   iteration's plan short and lets a lost executor be replaced without recomputing earlier updates.

Explicit feedback minimises ``sum (r - x.y)^2 + reg * (n_u |x_u|^2 + n_i |y_i|^2)`` over every
rating (weighted-lambda regularisation). Implicit feedback follows Hu, Koren and Volinsky
(2008): preference 1 for a positive rating, confidence ``1 + alpha * |r|``, with the same
weighted regularisation over positive ratings.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, FloatType, IntegerType, StructField, StructType

from habitcast.functions.keys import encode_ids
from habitcast.session import Stage, batches_by_rows, join_path, path_exists, ship_library

DEFAULT_MAX_BROADCAST_ROWS = 500_000
WEIGHTS = ["wg", "wb", "wr"]


def factor_cols(rank: int, prefix: str = "f") -> list[str]:
    return [f"{prefix}{j}" for j in range(rank)]


def _upper_pairs(rank: int) -> list[tuple[int, int]]:
    return [(a, b) for a in range(rank) for b in range(a, rank)]


def _factor_schema(code: str, rank: int) -> StructType:
    return StructType([StructField(code, IntegerType(), False)] +
                      [StructField(c, DoubleType(), False) for c in factor_cols(rank)])


def _sum_by(codes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct codes in order, and the sum of the rows of each."""
    if (codes[1:] < codes[:-1]).any():
        order = np.argsort(codes, kind="stable")
        codes, rows = codes[order], rows[order]
    first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[:len(codes)])
    return codes[first], np.add.reduceat(rows, first, axis=0) if len(first) else rows


def _normal_rows(weights: np.ndarray, vectors: np.ndarray, total: np.ndarray) -> np.ndarray:
    """What each pair adds to its id's sums: upper Gram triangle, right-hand side, regularisation weight.

    Two more columns tell whether an id's sums are whole: its pairs counted, and their ``total`` for each.
    """
    # held column by column, so that sums over neighbouring pairs read neighbouring numbers
    (wg, wb, wr), vectors = np.ascontiguousarray(weights.T), np.ascontiguousarray(vectors.T)
    gram = [wg * x * vectors[a:] for a, x in enumerate(vectors)]
    return np.vstack([*gram, wb * vectors, wr, np.ones_like(wr), total]).T


def _columns(table: pa.RecordBatch | pa.Table, names: Iterable[str]) -> np.ndarray:
    return np.column_stack([table.column(c).to_numpy() for c in names])


def _solve(sums: np.ndarray, rank: int, reg: float, gram_base: np.ndarray | None) -> np.ndarray:
    """The factor vectors that solve the systems given by whole sums, one a row."""
    upper, diagonal = np.triu_indices(rank), np.arange(rank)
    a = np.zeros((len(sums), rank, rank))
    a[:, upper[0], upper[1]] = a[:, upper[1], upper[0]] = sums[:, :-rank - 1]
    if gram_base is not None:
        a += gram_base
    a[:, diagonal, diagonal] += reg * sums[:, -1:]
    b = sums[:, -rank - 1:-1]
    try:
        return np.linalg.solve(a, b[..., None])[..., 0]
    except np.linalg.LinAlgError:
        return np.stack([np.linalg.lstsq(m, y, rcond=None)[0] for m, y in zip(a, b)])


def _part_solver(code: str, rank: int, reg: float, gram_base: np.ndarray | None):
    """Adds up the rows of each code and solves it at once where all its pairs are there.

    Takes ``(codes, rows)`` in order of code. Codes whose other pairs lie elsewhere keep their sums.
    """
    width = rank * (rank + 1) // 2 + rank + 1
    names = [code, *factor_cols(rank), "sums"]

    def results(codes: np.ndarray, sums: np.ndarray) -> Iterator[pa.RecordBatch]:
        whole = sums[:, -1] == sums[:, -2] ** 2
        if whole.any():
            x = _solve(sums[whole, :width], rank, reg, gram_base)
            yield pa.RecordBatch.from_arrays([pa.array(codes[whole], pa.int32()), *map(pa.array, x.T.copy()),
                                              pa.nulls(len(x), pa.list_(pa.float64()))], names=names)
        if not whole.all():
            part = sums[~whole, :width]
            ends = pa.array(np.arange(len(part) + 1, dtype=np.int32) * width)
            yield pa.RecordBatch.from_arrays(
                [pa.array(codes[~whole], pa.int32()), *[pa.nulls(len(part), pa.float64())] * rank,
                 pa.ListArray.from_arrays(ends, pa.array(part.ravel()))], names=names)

    def run(pieces: Iterator[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        codes, sums = np.empty(0, dtype=np.int32), np.empty((0, width + 2))
        for more, rows in pieces:
            if len(more):
                some, rows = _sum_by(more, rows)
                codes, sums = _sum_by(np.append(codes, some), np.vstack([sums, rows]))
                # the last code may go on in the next piece
                last = codes == more[-1]
                yield from results(codes[~last], sums[~last])
                codes, sums = codes[last], sums[last]
        yield from results(codes, sums)

    return run


def _solver(code: str, rank: int, reg: float, gram_base: np.ndarray | None):
    """Adds the partial sums of each code, which arrive in order of code, and solves its system."""
    width = rank * (rank + 1) // 2 + rank + 1

    def solved(codes: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        x = _solve(sums, rank, reg, gram_base)
        return pa.RecordBatch.from_arrays([pa.array(codes, pa.int32()), *map(pa.array, x.T.copy())],
                                          names=[code, *factor_cols(rank)])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, sums = np.empty(0, dtype=np.int32), np.empty((0, width))
        for batch in batches:
            more = batch.column(1).flatten().to_numpy().reshape(-1, width)
            codes, sums = _sum_by(np.append(codes, batch.column(0).to_numpy()), np.vstack([sums, more]))
            # the last code may go on in the next batch
            if len(codes) > 1:
                yield solved(codes[:-1], sums[:-1])
                codes, sums = codes[-1:], sums[-1:]
        if len(codes):
            yield solved(codes, sums)

    return solve


@dataclass
class FactorModel:
    """A trained factorisation: factor vectors keyed by original id and by integer code."""

    rank: int
    implicit: bool
    user_vectors: DataFrame  # (user id, u code, f0 .. f{rank-1})
    item_vectors: DataFrame  # (item id, i code, f0 .. f{rank-1})
    params: dict = field(default_factory=dict)

    def factors(self, side: str) -> DataFrame:
        """``(id, features array<float>)`` of one side, ``"user"`` or ``"item"``."""
        vec = self.user_vectors if side == "user" else self.item_vectors
        return vec.select(F.col("id"), F.array(*[F.col(c).cast(FloatType()) for c in factor_cols(self.rank)]).alias("features"))

    def score_pairs(self, pairs: DataFrame, user: str = "user", item: str = "item", out: str = "score") -> DataFrame:
        """Score (user, item) pairs; pairs with an id the model never saw are dropped."""
        uv = self.user_vectors.select(F.col("id").alias(user), *[F.col(c).alias(f"_u{c}") for c in factor_cols(self.rank)])
        iv = self.item_vectors.select(F.col("id").alias(item), *[F.col(c).alias(f"_i{c}") for c in factor_cols(self.rank)])
        joined = pairs.join(uv, user, "inner").join(iv, item, "inner")
        return joined.select(*pairs.columns, dot([f"_u{c}" for c in factor_cols(self.rank)],
                                                  [f"_i{c}" for c in factor_cols(self.rank)]).alias(out))

    def save(self, path: str, overwrite: bool = False) -> None:
        """Write factors by code under ``path/model`` and the id dictionaries beside them.

        Layout: ``model/user_factors``, ``model/item_factors``, ``model/metadata``,
        ``user_dictionary`` and ``item_dictionary`` (Parquet). Fails when ``path`` exists
        unless ``overwrite`` is set.
        """
        spark = self.user_vectors.sparkSession
        if path_exists(spark, path) and not overwrite:
            raise FileExistsError(f"model folder {path} exists; pass overwrite=True to replace it")
        mode = "overwrite"
        fc = factor_cols(self.rank)
        self.user_vectors.select("code", *fc).write.mode(mode).parquet(join_path(path, "model/user_factors"))
        self.item_vectors.select("code", *fc).write.mode(mode).parquet(join_path(path, "model/item_factors"))
        self.user_vectors.select("id", "code").write.mode(mode).parquet(join_path(path, "user_dictionary"))
        self.item_vectors.select("id", "code").write.mode(mode).parquet(join_path(path, "item_dictionary"))
        meta = {"rank": self.rank, "implicit": self.implicit, **self.params}
        spark.createDataFrame([(json.dumps(meta),)], "metadata string").coalesce(1).write.mode(mode).text(
            join_path(path, "model/metadata"))

    @staticmethod
    def load(spark: SparkSession, path: str) -> FactorModel:
        meta = json.loads(spark.read.text(join_path(path, "model/metadata")).first()[0])
        rank = int(meta.pop("rank"))
        implicit = bool(meta.pop("implicit"))

        def side(name: str) -> DataFrame:
            factors = spark.read.parquet(join_path(path, f"model/{name}_factors"))
            ids = spark.read.parquet(join_path(path, f"{name}_dictionary"))
            return ids.join(factors, "code").select("id", "code", *factor_cols(rank))

        return FactorModel(rank, implicit, side("user"), side("item"), meta)


def dot(left: list[str], right: list[str]) -> Column:
    expr = F.lit(0.0)
    for a, b in zip(left, right):
        expr = expr + F.col(a) * F.col(b)
    return expr


def aggregate_pairs(ratings: DataFrame, user: str = "user", item: str = "item", rating: str = "rating",
                    implicit: bool = False, alpha: float = 1.0) -> DataFrame:
    """One row per distinct (user, item) with the weights of its ratings.

    ``n``, ``s``, ``s2``: count, sum and sum of squares of the ratings (for error reports);
    ``wg``, ``wb``, ``wr``: the pair's weight in the Gram matrix, in the right-hand side and in
    the regularisation count. Map-side partial aggregation collapses repeats before the shuffle.
    """
    r = F.col(rating).cast("double")
    if implicit:
        wg = F.sum(alpha * F.abs(r))
        wb = F.sum(F.when(r > 0, 1.0 + alpha * F.abs(r)).otherwise(0.0))
        wr = F.count_if(r > 0).cast("double")
    else:
        wg = F.count("*").cast("double")
        wb = F.sum(r)
        wr = F.count("*").cast("double")
    return ratings.groupBy(F.col(user).alias("user"), F.col(item).alias("item")).agg(
        F.count("*").alias("n"), F.sum(r).alias("s"), F.sum(r * r).alias("s2"),
        wg.alias("wg"), wb.alias("wb"), wr.alias("wr"),
    )


def _init_factors(ids: DataFrame, code: str, rank: int, seed: int) -> DataFrame:
    """``ids`` with deterministic positive start vectors of unit length, a function of (code, seed)."""
    raw = [(F.pmod(F.xxhash64(F.col(code), F.lit(seed), F.lit(j)), F.lit(1 << 30)) + 1) / float(1 << 30)
           for j in range(rank)]
    norm = F.sqrt(sum((x * x for x in raw), F.lit(0.0)))
    return ids.select("*", *[(x / norm).alias(c) for x, c in zip(raw, factor_cols(rank))])


def _gram(factors: DataFrame, rank: int) -> np.ndarray:
    """``Y^T Y`` of a factor table: one aggregate row of rank*(rank+1)/2 sums."""
    row = factors.agg(*[F.sum(F.col(f"f{a}") * F.col(f"f{b}")) for a, b in _upper_pairs(rank)]).first()
    g = np.zeros((rank, rank))
    iu = np.triu_indices(rank)
    vals = np.array([0.0 if v is None else float(v) for v in row])
    g[iu] = vals
    g[(iu[1], iu[0])] = vals
    return g


def spread_pairs(coded: DataFrame, by: str, other: str, parts: int) -> DataFrame:
    """Pairs in order of ``by``, cut into ``parts`` stretches of about equal size named by ``part``.

    An id with more pairs than fit one stretch goes on in the next, so no part grows with one id.
    ``total`` is the number of pairs of the row's id.
    """
    totals = coded.groupBy(by).agg(F.count("*").alias("total"))
    return (coded.select("u", "i", *WEIGHTS).join(totals, by).repartitionByRange(parts, by, other)
            .withColumn("part", F.spark_partition_id()).sortWithinPartitions(by))


def merge_own_items(stage: Stage, coded: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(items, pairs)`` for explicit ratings of which many items have a single user, such as exact times.

    The vector of such an item follows from its user's vector and its weights alone. Those of one user
    with equal weights thus stay equal, and one of them stands for all: ``alike`` tells for how many.
    ``items`` has one row per item ``(item, i, raters)``, with user and weights of those with a single one.
    """
    items = stage.put(coded.groupBy("item", "i").agg(
        F.count("*").alias("raters"), F.min("u").alias("u"), *[F.min(c).alias(c) for c in WEIGHTS]), "rated_items")
    own = items.where("raters = 1").groupBy("u", *WEIGHTS).agg(F.min("i").alias("i"), F.count("*").alias("alike"))
    shared = coded.join(items.where("raters > 1").select("i"), "i", "left_semi")
    return items, stage.put(shared.select("u", "i", *WEIGHTS, F.lit(1).cast("long").alias("alike")).unionByName(own), "merged")


def own_item_vectors(items: DataFrame, users: DataFrame, rank: int, reg: float) -> DataFrame:
    """``(id, code, f0 ..)`` of the items with a single user, solved from that user's vector in closed form."""
    names = factor_cols(rank)
    size = sum((F.col(c) * F.col(c) for c in names), F.lit(0.0))
    times = F.coalesce(F.try_divide(F.col("wb"), F.col("wg") * size + F.lit(reg) * F.col("wr")), F.lit(0.0))
    return items.where("raters = 1").join(users, "u").withColumn("times", times).select(
        F.col("item").alias("id"), F.col("i").alias("code"), *[(F.col(c) * F.col("times")).alias(c) for c in names])


def _with_vectors(pairs: DataFrame, src: str, rank: int, solve, schema: StructType) -> DataFrame:
    names = factor_cols(rank)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return solve((b.column(0).to_numpy(), _normal_rows(_columns(b, WEIGHTS), _columns(b, names), b.column("total").to_numpy()))
                     for b in batches)

    return pairs.select(src, *WEIGHTS, "total", *names).mapInArrow(run, schema)


def _with_shuffle(pairs: DataFrame, needed: DataFrame, src: str, dst: str, factors: DataFrame, rank: int, solve,
                  schema: StructType) -> DataFrame:
    names = factor_cols(rank)

    def run(rows: pa.Table, vectors: pa.Table) -> pa.Table:
        known = vectors.column(dst).to_numpy()
        order = np.argsort(known)
        matrix = _columns(vectors, names)[order]
        rows = rows.sort_by(src)
        at = np.searchsorted(known[order], rows.column(dst).to_numpy())
        codes, weights, total = rows.column(src).to_numpy(), _columns(rows, WEIGHTS), rows.column("total").to_numpy()
        steps = [slice(k, k + 10_000) for k in range(0, len(codes), 10_000)]
        return pa.Table.from_batches(solve((codes[s], _normal_rows(weights[s], matrix[at[s]], total[s])) for s in steps))

    vectors = needed.join(factors, dst)
    return pairs.groupBy("part").cogroup(vectors.groupBy("part")).applyInArrow(run, schema)


def _half_step(stage: Stage, pairs: DataFrame, needed: DataFrame | None, src: str, dst: str, factors: DataFrame | None, rank: int,
               reg: float, implicit: bool) -> tuple[DataFrame, list[DataFrame]]:
    """Every ``src`` vector, solved with the ``dst`` vectors ``factors`` fixed, and the staged tables behind them.

    ``needed`` lists which vectors each part of ``pairs`` uses; None broadcasts them all. Without
    ``factors``, the pairs of an explicit model hold the vectors themselves.
    """
    gram_base = _gram(factors, rank) if implicit else None
    schema = StructType([StructField(src, IntegerType()), *[StructField(c, DoubleType()) for c in factor_cols(rank)],
                         StructField("sums", ArrayType(DoubleType()))])
    solve = _part_solver(src, rank, reg, gram_base)
    with batches_by_rows(stage.spark):
        if factors is not None and needed is None:
            pairs = pairs.join(F.broadcast(factors), dst)
        step = stage.put(_with_vectors(pairs, src, rank, solve, schema) if needed is None
                         else _with_shuffle(pairs, needed, src, dst, factors, rank, solve, schema), f"{src}_factors")
    whole = step.where("f0 is not null").drop("sums")
    split = step.where("f0 is null").select(src, "sums")
    if split.isEmpty():
        return whole, [step]
    rest = stage.put(split.repartition(src).sortWithinPartitions(src).mapInArrow(
        _solver(src, rank, reg, gram_base), _factor_schema(src, rank)), f"{src}_split_factors")
    return whole.union(rest), [step, rest]


def fit_als(ratings: DataFrame, user: str = "user", item: str = "item", rating: str = "rating",
            rank: int = 10, max_iter: int = 10, reg: float = 0.01, implicit: bool = False,
            alpha: float = 1.0, seed: int = 42, num_partitions: int | None = None,
            max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
            pairs_per_partition: int = 250_000) -> tuple[FactorModel, DataFrame]:
    """Train a factorisation on ``(user, item, rating)`` rows.

    Returns the model and the coded pair table ``(user, item, u, i, n, s, s2, wg, wb, wr)``
    (written to shared storage), which scoring and error reports reuse instead of rescanning the ratings.
    Results do not depend on how the input is partitioned: start vectors are a function of the
    id codes and the seed, and codes are a function of the id set.
    """
    spark = ratings.sparkSession
    ship_library(spark)
    stage = Stage(spark, "als")
    pairs = stage.put(aggregate_pairs(ratings, user, item, rating, implicit, alpha), "pairs")
    users = stage.put(encode_ids(pairs, "user", "u"), "users")
    items = stage.put(encode_ids(pairs, "item", "i"), "items")
    n_users, n_items = users.count(), items.count()
    coded = stage.put(pairs.join(users, "user").join(items, "item"), "coded")
    n_pairs = coded.count()

    def parts(n: int) -> int:
        """Parts stay the same size however many pairs there are; few pairs are spread over all cores."""
        return num_partitions or max(1, -(-n // pairs_per_partition), min(spark.sparkContext.defaultParallelism, n // 10_000))

    rated_items = merged = item_f = None
    user_tables, item_tables = [], []
    by_user = by_item = coded
    if not implicit and n_pairs < 4 * n_items:
        # start vectors differ between items that are alike later on, so the first update takes every pair
        first = _init_factors(spread_pairs(coded, "u", "i", parts(n_pairs)), "i", rank, seed)
        user_f, user_tables = _half_step(stage, first, None, "u", "i", None, rank, reg, implicit)
        rated_items, merged = merge_own_items(stage, coded)
        n_pairs, n_items = merged.count(), merged.select("i").distinct().count()
        by_user = merged.select("u", "i", *[(F.col(c) * F.col("alike")).alias(c) for c in WEIGHTS])
        by_item = merged
    else:
        item_f = stage.put(_init_factors(items.select("i"), "i", rank, seed), "item_factors")
        item_tables = [item_f]
    by_user = stage.put(spread_pairs(by_user, "u", "i", parts(n_pairs)), "by_user")
    by_item = stage.put(spread_pairs(by_item, "i", "u", parts(n_pairs)), "by_item")
    items_needed = users_needed = None
    if n_items > max_broadcast_rows:
        items_needed = stage.put(by_user.select("i", "part").distinct(), "items_needed")
    if n_users > max_broadcast_rows:
        users_needed = stage.put(by_item.select("u", "part").distinct(), "users_needed")

    for _ in range(max_iter):
        last = item_tables
        if item_f is not None:
            last = user_tables + item_tables
            user_f, user_tables = _half_step(stage, by_user, items_needed, "u", "i", item_f, rank, reg, implicit)
        item_f, item_tables = _half_step(stage, by_item, users_needed, "i", "u", user_f, rank, reg, implicit)
        for done in last:
            stage.drop(done)
    fc = factor_cols(rank)
    user_vectors = stage.put(users.join(user_f, "u").select(F.col("user").alias("id"), F.col("u").alias("code"), *fc), "user_vectors")
    known = items if merged is None else rated_items.where("raters > 1").select("item", "i")
    item_vectors = known.join(item_f, "i").select(F.col("item").alias("id"), F.col("i").alias("code"), *fc)
    if merged is not None:
        item_vectors = item_vectors.unionByName(own_item_vectors(rated_items, user_f, rank, reg))
    item_vectors = stage.put(item_vectors, "item_vectors")
    # the coded pairs and the vectors were written on their own; nothing reads the rest any more
    for done in filter(None, (pairs, users, items, rated_items, merged, by_user, by_item, items_needed, users_needed, *user_tables, *item_tables)):
        stage.drop(done)
    model = FactorModel(rank, implicit, user_vectors, item_vectors,
                        {"max_iter": max_iter, "reg": reg, "alpha": alpha, "seed": seed})
    return model, coded


def score_coded_pairs(model: FactorModel, coded: DataFrame) -> DataFrame:
    """Score the training pair table: ``(user, item, n, s, s2, score)``."""
    fc = factor_cols(model.rank)
    uv = model.user_vectors.select(F.col("code").alias("u"), *[F.col(c).alias(f"_u{c}") for c in fc])
    iv = model.item_vectors.select(F.col("code").alias("i"), *[F.col(c).alias(f"_i{c}") for c in fc])
    return coded.join(uv, "u").join(iv, "i").select(
        "user", "item", "n", "s", "s2",
        dot([f"_u{c}" for c in fc], [f"_i{c}" for c in fc]).alias("score"),
    )


def fit_new_users(model: FactorModel, ratings: DataFrame, max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
                  pairs_per_partition: int = 250_000) -> tuple[DataFrame, DataFrame]:
    """User vectors for ``(user, item, rating)`` rows by the model's training rule, with its item vectors held.

    Returns ``(id, f0 ..)`` for every user with a rating of an item that the model knows, whether or
    not it knows the user, and their rated pairs ``(user, item, u, i, ...)``. Each user is solved
    from their own ratings only. The model stays as it is.
    """
    spark = ratings.sparkSession
    ship_library(spark)
    stage = Stage(spark, "new_users")
    items = model.item_vectors.select(F.col("id").alias("item"), F.col("code").alias("i"))
    pairs = stage.put(aggregate_pairs(ratings, implicit=model.implicit, alpha=model.params["alpha"]).join(items, "item"), "pairs")
    users = stage.put(encode_ids(pairs, "user", "u"), "users")
    coded = stage.put(pairs.join(users, "user"), "coded")
    parts = max(1, -(-coded.count() // pairs_per_partition))
    by_user = stage.put(spread_pairs(coded, "u", "i", parts), "by_user")
    factors = stage.put(model.item_vectors.select(F.col("code").alias("i"), *factor_cols(model.rank)), "item_factors")
    needed = None
    if factors.count() > max_broadcast_rows:
        needed = stage.put(by_user.select("i", "part").distinct(), "items_needed")
    solved, tables = _half_step(stage, by_user, needed, "u", "i", factors, model.rank, model.params["reg"], model.implicit)
    vectors = stage.put(users.join(solved, "u").select(F.col("user").alias("id"), *factor_cols(model.rank)), "vectors")
    for done in filter(None, (pairs, users, by_user, needed, factors, *tables)):
        stage.drop(done)
    return vectors, coded


def _best_of_block(k: int, rank: int, cells: int = 4_000_000, first: int = 1_024):
    """Each user's ``k`` best unseen items of one block of items, for one block of users.

    Items are taken in order of vector length, the longest first. No score exceeds the product of
    both lengths, so a user is done once that product falls below their ``k``-th best score.
    """
    names = factor_cols(rank)

    def best(users: pa.Table, items: pa.Table) -> pa.Table:
        # Arrow sorts text by its bytes, so that of equal scores the first item has the smallest id
        items = items.sort_by("item")
        vectors, matrix = _columns(users, names), _columns(items, names)
        sizes = np.linalg.norm(matrix, axis=1)
        by_size = np.argsort(-sizes, kind="stable")
        matrix, sizes = matrix[by_size].T.copy(), sizes[by_size]
        codes = items.column("code").to_numpy()[by_size]
        by_code = np.argsort(codes)
        lengths = pc.list_value_length(users.column("seen")).to_numpy()
        ends = np.append(0, np.cumsum(lengths))
        seen = pc.list_flatten(users.column("seen")).to_numpy()
        seen = by_code[np.searchsorted(codes[by_code], seen)] if len(seen) else seen
        # rounding may lift a score slightly above the product of the lengths
        reach, least_known = np.linalg.norm(vectors, axis=1) * (1 + 1e-9), users.column("least").to_numpy()
        step = max(1, cells // max(1, min(len(codes), 4 * first)))
        found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0), np.empty(0, dtype=np.int32))]
        for at in range(0, len(vectors) if len(codes) else 0, step):
            stop = min(at + step, len(vectors))
            least = least_known[at:stop].copy()
            of, place_seen = np.repeat(np.arange(stop - at), lengths[at:stop]), seen[ends[at]:ends[stop]]
            row, col, score = np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64), np.empty(0)
            start, width = 0, first
            while start < len(codes):
                left = np.flatnonzero(reach[at:stop] * sizes[start] >= least)
                if not len(left):
                    break
                end = min(start + width, len(codes))
                scores = vectors[at + left] @ matrix[:, start:end]
                line = np.full(stop - at, -1)
                line[left] = np.arange(len(left))
                here = (place_seen >= start) & (place_seen < end) & (line[of] >= 0)
                scores[line[of[here]], place_seen[here] - start] = -np.inf
                bound = least[left]
                if start == 0 and k < end:
                    bound = np.maximum(bound, np.partition(scores, -k, axis=1)[:, -k])
                r, c = np.nonzero((scores >= bound[:, None]) & (scores > -np.inf))
                row, col = np.append(row, left[r]), np.append(col, by_size[start + c])
                score = np.append(score, scores[r, c])
                order = np.lexsort((col, -score, row))
                row, col, score = row[order], col[order], score[order]
                place = np.arange(len(row)) - np.searchsorted(row, row) + 1
                row, col, score, place = (x[place <= k] for x in (row, col, score, place))
                full = place == k
                least[row[full]] = np.maximum(least[row[full]], score[full])
                start, width = end, 4 * first
            if len(row):
                found.append((row + at, col, score, place.astype(np.int32)))
        row, col, score, place = map(np.concatenate, zip(*found))
        return pa.table({"user": users.column("id").take(pa.array(row)), "item": items.column("item").take(pa.array(col)),
                         "score": score, "rank": place})

    return best


def best_unseen(users: DataFrame, items: DataFrame, seen: DataFrame, rank: int, k: int,
                block_rows: int = 100_000, seen_per_block: int = 5_000_000) -> DataFrame:
    """Each user's ``k`` best items that they have not seen: ``(user, rank, item, score)``.

    ``users`` holds ``(id, f0 ..)``, ``items`` ``(id, code, f0 ..)`` and ``seen`` distinct ``(user, i)``
    with the codes of ``items``. Users and items are dealt into blocks of about ``block_rows``, items by
    the length of their vectors. Every user is compared with the block of the longest vectors, and with
    another block only if a vector as long as its longest could reach their ``k``-th best score. A task
    holds one block of users and one of items, however many there are. Ties go to the smaller item id.
    """
    spark = users.sparkSession
    ship_library(spark)
    stage = Stage(spark, "best-unseen")
    names = factor_cols(rank)
    size = F.sqrt(sum((F.col(c) * F.col(c) for c in names), F.lit(0.0)))
    n_items = items.count()
    blocks = max(1, -(-n_items // block_rows))
    cuts = items.select(size.alias("size")).approxQuantile("size", [i / blocks for i in range(1, blocks)], 0.1 / blocks) if blocks > 1 else []
    # block 0 holds the longest vectors
    item_block = sum((F.when(size < cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")
    placed = items.select(F.col("id").alias("item"), "code", *names, item_block.alias("item_block"), size.alias("size"))
    if blocks > 1:
        placed = stage.put(placed, "items")
        seen = stage.put(seen.join(placed.select(F.col("code").alias("i"), "item_block"), "i").select(
            F.col("user").alias("id"), "i", "item_block"), "seen")
    else:
        seen = seen.select(F.col("user").alias("id"), "i", F.lit(0).alias("item_block"))

    def compare(wanted: DataFrame, candidates: DataFrame, n_wanted: int, n_seen: int) -> DataFrame:
        """The best items of ``wanted`` users ``(id, f0 .., item_block, least)`` in each of their blocks."""
        deals = max(1, -(-n_wanted // block_rows), -(-n_seen // seen_per_block),
                    min(spark.sparkContext.defaultParallelism, n_wanted // 500))
        lists = seen.groupBy("id", "item_block").agg(F.collect_list("i").alias("seen"))
        left = wanted.withColumn("user_block", F.pmod(F.xxhash64("id"), F.lit(deals)).cast("int")).join(
            lists, ["id", "item_block"], "left").withColumn("seen", F.coalesce("seen", F.array().cast("array<int>")))
        right = candidates.select("item", "code", *names, "item_block", F.explode(F.sequence(F.lit(0), F.lit(deals - 1))).alias("user_block"))
        keys = ["user_block", "item_block"]
        return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(
            _best_of_block(k, rank), "user string, item string, score double, rank int")

    nothing = F.lit(float("-inf"))
    found = compare(users.select("id", *names, F.lit(0).alias("item_block"), nothing.alias("least")),
                    placed.where("item_block = 0"), users.count(), seen.where("item_block = 0").count())
    if blocks > 1:
        found = stage.put(found, "found")
        least = found.where(F.col("rank") == k).select(F.col("user").alias("id"), F.col("score").alias("least"))
        longest = placed.where("item_block > 0").groupBy("item_block").agg(F.max("size").alias("longest"))
        more = stage.put(users.select("id", *names).join(least, "id", "left").withColumn("least", F.coalesce("least", nothing)).join(
            F.broadcast(longest), size * F.col("longest") * (1 + 1e-9) >= F.col("least")).select(
            "id", *names, "item_block", "least"), "more")
        n_more = more.count()
        if n_more:
            # at most k rows per user and block of items
            order = Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item"))
            found = found.union(compare(more, placed.where("item_block > 0"), n_more // (blocks - 1), seen.count() // blocks)).withColumn(
                "rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return found.select("user", "rank", "item", "score")


def recommend_unseen(model: FactorModel, coded: DataFrame, k: int = 10, users: DataFrame | None = None,
                     block_rows: int = 100_000) -> DataFrame:
    """Top-k items per user among items the user never rated: ``(user, rank, item, score)``.

    ``coded`` are the rated pairs that :func:`fit_als` returns. ``users`` optionally restricts the
    users (a DataFrame with a ``user`` column).
    """
    vectors, seen = model.user_vectors, coded.select("user", "i")
    if users is not None:
        wanted = users.select(F.col("user").alias("id")).distinct()
        vectors = vectors.join(wanted, "id", "left_semi")
        seen = seen.join(wanted.withColumnRenamed("id", "user"), "user", "left_semi")
    return best_unseen(vectors, model.item_vectors, seen, model.rank, k, block_rows)
