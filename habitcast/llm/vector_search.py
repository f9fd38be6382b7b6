"""Exact top-k inner-product search with an impact-ordered index."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from habitcast.llm.common import prepare_workers

HITS = "query_id long, vec_id long, score long"
#: Components that are indexed together, and queries that are asked together.
SLICE_VALUES, QUERIES = 500_000, 512
#: Small tables are not cut into blocks of fewer rows than this.
LEAST_ROWS = 1_000


class ImpactIndex:
    """Postings of a block of integer vectors, cut into segments by quantised impact.

    A posting is one component of one vector; its impact is its size on a scale of powers of two.
    ``segments`` hold the postings by descending impact, and ``rest`` holds what each vector still
    has after each segment, as a Euclidean length.
    """

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        size = np.abs(vectors)
        top = max(1, int(size.max(initial=0)))
        edges = [top + 1, *(math.ceil(top / d) for d in (3, 6, 12)), 0]
        self.segments, self.rest = [], []
        for high, low in zip(edges, edges[1:]):
            if high > low:
                self.segments.append(np.where((size >= low) & (size < high), vectors, 0).T)
                self.rest.append(np.sqrt(np.square(np.where(size < low, vectors, 0)).sum(axis=1)))

    def top(self, queries: np.ndarray, k: int, enough: int = 64) -> list[np.ndarray]:
        """Positions of every vector that can be among the ``k`` best of each query, ties included.

        Segments are added score at a time for all open queries. After each one, a vector's true
        score lies within (query length x rest) of its sum. Vectors whose upper bound is below the
        k-th best lower bound are out for certain. A query closes once ``enough`` vectors or fewer
        can still be members, or after the last segment, when the sums are exact.
        """
        found: list[np.ndarray] = [np.empty(0, dtype=int)] * len(queries)
        open_, sums = np.arange(len(queries)), np.zeros((len(queries), len(self.vectors)))
        length = np.sqrt(np.square(queries).sum(axis=1))
        k = min(k, len(self.vectors))
        for i, (segment, rest) in enumerate(zip(self.segments, self.rest)):
            sums += queries[open_] @ segment
            slack = length[open_, None] * rest * (1 + 1e-9) + 1e-6 * (i + 1 < len(self.segments))
            floor = np.partition(sums - slack, len(self.vectors) - k, axis=1)[:, len(self.vectors) - k, None]
            possible = sums + slack >= floor
            closed = (possible.sum(axis=1) <= max(enough, k)) | (i + 1 == len(self.segments))
            for j in np.flatnonzero(closed):
                found[open_[j]] = np.flatnonzero(possible[j])
            open_, sums = open_[~closed], sums[~closed]
            if not len(open_):
                break
        return found


def _best_in_block(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, own: np.ndarray, k: int) -> pd.DataFrame:
    """The ``k`` best of ``vectors`` for every query, except those with the query's own id.

    Vectors are indexed in slices by descending length. A query is not sent to a slice whose
    longest vector can't reach the ``k``-th best score found so far.
    """
    length = np.sqrt(np.square(vectors).sum(axis=1))
    order = np.argsort(-length, kind="stable")
    vectors, ids, length = vectors[order], ids[order], length[order]
    reach = np.sqrt(np.square(queries).sum(axis=1)) * (1 + 1e-9)
    floor = np.full(len(queries), -np.inf)
    found = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64))] * len(queries)
    step = max(1, SLICE_VALUES // vectors.shape[1])
    for at in range(0, len(vectors), step):
        asking = np.flatnonzero(reach * length[at] >= floor)
        if not len(asking):
            break
        part, names = vectors[at:at + step], ids[at:at + step]
        index = ImpactIndex(part)
        # a query finds its own rows too, so it asks for as many more as an id has rows here
        extra = int(np.unique(names, return_counts=True)[1].max())
        for some in np.split(asking, range(QUERIES, len(asking), QUERIES)):
            for i, members in zip(some, index.top(queries[some], k + extra)):
                members = members[names[members] != own[i]]
                # sums of doubles are exact up to 2**53
                scores = np.concatenate([found[i][0], (part[members] @ queries[i]).astype(np.int64)])
                known = np.concatenate([found[i][1], names[members]])
                best = np.lexsort((known, -scores))[:k]
                found[i] = scores[best], known[best]
                if len(best) == k:
                    floor[i] = scores[best[-1]]
    return pd.DataFrame({"query_id": np.repeat(own, [len(s) for s, _ in found]),
                         "vec_id": np.concatenate([n for _, n in found]), "score": np.concatenate([s for s, _ in found])})


def exact_top_k(vectors: DataFrame, query: str, k: int = 5, scale: int = 256,
                block_values: int = 4_000_000) -> DataFrame:
    """The ``k`` best other vectors of every row for which the SQL condition ``query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``. Components x become floor(scale * x), and the
    score is the integer inner product. Returns ``(query_id, rank, vec_id, score)`` with ranks from
    1 and ties in favour of the smaller ``vec_id``; fewer rows where fewer candidates exist. Rows
    whose id or vector is null, or whose vector holds null or non-finite components, take no part,
    and vectors of different lengths are never compared. A row is never its own result, nor is
    another row with the same ``vec_id``. Repeated query rows are asked once; repeated candidates
    each take a rank.

    Vectors are dealt into blocks of about ``block_values`` components and so are the queries; every
    pair of blocks is one task's work, which returns ``k`` rows per query. Equally large blocks on
    both sides keep the number of copies low. Nothing is collected or broadcast.
    """
    prepare_workers(vectors.sparkSession)
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        "vec_id is not null and embedding is not null and forall(embedding, "
        "x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    asked = whole.where(query).distinct()
    sizes = whole.agg(F.count("*").alias("rows"), F.sum(F.size("embedding")).alias("values"),
                      F.count_if(F.expr(query)).alias("asked")).first()
    width = (sizes["values"] or 0) / max(1, sizes["rows"])
    # a small table still gives every core a block
    cores = min(vectors.sparkSession.sparkContext.defaultParallelism, math.ceil(sizes["rows"] / LEAST_ROWS))
    blocks = max(1, cores, math.ceil(sizes["rows"] * width / block_values))
    query_blocks = max(1, math.ceil(sizes["asked"] * width / block_values))
    dims = F.size("embedding").alias("dims")
    at = [F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int") for n in (blocks, query_blocks)]
    every = [F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (query_blocks, blocks)]
    left = asked.select("vec_id", "embedding", dims, at[1].alias("query_block"), every[1].alias("block"))
    right = whole.select("vec_id", "embedding", dims, every[0].alias("query_block"), at[0].alias("block"))

    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(rows) or not len(rows["embedding"].iloc[0]):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, x = (np.floor(np.stack(df["embedding"].to_list()) * scale) for df in (queries, rows))
        return _best_in_block(q, x, rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy(), k)

    cells = ("dims", "query_block", "block")
    best = left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInPandas(search, HITS)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", F.col("rank").cast("int"), "vec_id", "score")
