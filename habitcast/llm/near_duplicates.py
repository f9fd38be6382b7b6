"""Near-duplicate documents: MinHash candidates, sequential Bayesian pruning, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import arrow_batches, connected_components, prepare_workers
from habitcast.session import Stage

HASHES, BATCH = 256, 32
#: Rows of 20 bytes that may be sent to every executor.
MOST_BROADCAST = 1_000_000
#: Documents, and roughly shingles, that are compared with each other in one task.
BLOCK_DOCUMENTS, BLOCK_SHINGLES = 512, 4_000_000
SIGNED = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                    ("bands", pa.list_(pa.int64()))])
LINKS = pa.schema([("a", pa.int64()), ("b", pa.int64())])
_FACTORS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], dtype=np.uint64)


def shingle_set(text: str | None, words: int) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``words`` words; a shorter text is one run.

    Only A-Z are lower-cased, and words are what ASCII white space separates.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, found), np.uint64, len(found))
    size = min(words, len(found))
    out = np.full(len(found) - size + 1 if size else 0, size, dtype=np.uint64)
    for i in range(size):
        out = (out ^ (out >> np.uint64(29))) * _FACTORS[0] + hashes[i:len(found) - size + 1 + i]
    return np.unique((out ^ (out >> np.uint64(32))) * _FACTORS[1])


@cache
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(11)
    return tuple(draw.integers(0, 1 << 32, (HASHES, 1), dtype=np.uint32) | np.uint32(1) for _ in range(2))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each of ``HASHES`` permutations of 32-bit numbers."""
    factor, shift = _permutations()
    least = np.full(HASHES, 0xFFFFFFFF, dtype=np.uint32)
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(short), 1024):
        np.minimum(least, (factor * short[at:at + 1024] + shift).min(axis=1), out=least)
    return least


def band_rows(similarity: float, miss: float) -> int:
    """The most rows a band can have so that a pair at ``similarity`` shares none with chance ``miss``."""
    return max(r for r in range(1, 17) if r == 1 or (1 - similarity**r) ** (HASHES // r) <= miss)


def matches_needed(similarity: float, miss: float) -> list[int]:
    """For 0, BATCH, 2 * BATCH, ... compared hashes, the fewest matches to go on with.

    With m of n hashes equal and every similarity equally likely beforehand, the similarity has a
    Beta(m + 1, n - m + 1) distribution. A pair is given up once the chance that it reaches
    ``similarity`` is below ``miss``; that chance is a binomial sum.
    """
    needed = []
    for n in range(0, HASHES + 1, BATCH):
        chance, m = 0.0, -1
        while chance < miss:
            m += 1
            chance += math.comb(n + 1, m) * similarity**m * (1 - similarity) ** (n + 1 - m)
        needed.append(m)
    return needed


def _common(a: np.ndarray, b: np.ndarray) -> int:
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    return int((both[1:] == both[:-1]).sum())


def linked_pairs(sets: list[np.ndarray], side: np.ndarray, percent: int, miss: float) -> Iterator[tuple[int, int]]:
    """Enough confirmed pairs to join all sets that are linked, directly or through others.

    Sets are linked if 100 * common >= percent * union. ``side`` is 0 or 1; if both occur, only
    pairs across the sides are looked at. Pairs already joined through others are skipped. The
    rest are compared a batch of hashes at a time and given up early; survivors are confirmed on
    their full sets.
    """
    needed = matches_needed(percent / 100, miss)
    order = np.argsort([len(s) for s in sets], kind="stable")
    sizes = np.array([len(sets[i]) for i in order])
    signed = np.stack([signature(sets[i]) for i in order])
    side, label = side[order], np.arange(len(order))
    both = side.min() != side.max()
    for i in range(len(order)):
        # sorted by size, so the sets large enough to differ too much are all at the end
        end = np.searchsorted(sizes, sizes[i] * 100 // percent, side="right")
        alive = np.arange(i + 1, max(end, i + 1))
        alive = alive[(label[alive] != label[i]) & ((side[alive] != side[i]) | (not both))]
        equal = np.zeros(len(alive), dtype=int)
        for step, least in enumerate(needed[1:]):
            if not len(alive):
                break
            part = slice(step * BATCH, (step + 1) * BATCH)
            equal += (signed[alive, part] == signed[i, part]).sum(axis=1)
            alive, equal = alive[equal >= least], equal[equal >= least]
        for j in alive[np.argsort(-equal, kind="stable")]:
            if label[j] != label[i]:
                common = _common(sets[order[i]], sets[order[j]])
                if 100 * common >= percent * (sizes[i] + sizes[j] - common):
                    label[label == label[j]] = label[i]
                    yield int(order[i]), int(order[j])


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, miss: float = 1e-5) -> DataFrame:
    """Groups of documents whose word shingles overlap by ``percent`` or more.

    Returns ``(doc_id, n_shingles, component_id, kept)`` for every row: the size of its set of
    distinct ``words``-word shingles, the smallest id reachable over links, and whether that is the
    document itself. Null, empty and blank texts have no shingles and are linked with nothing, and
    so are rows without an id (their component is null and they are kept). Copies of a row share
    its result.

    1. Documents with equal sets form a class, and only one of each class goes on.
    2. Bands of MinHash values link each class to the first of every bucket it falls in, a linear
       number of links, whose components are clusters that hold every similar pair (a pair is
       missed with chance ``miss``).
    3. Each cluster is compared in blocks of bounded size, see :func:`linked_pairs`.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    stage = Stage(spark, "near-duplicates")
    rows = band_rows(percent / 100, miss)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.random.default_rng(5).integers(0, 1 << 63, (HASHES // rows, rows), dtype=np.uint64) * np.uint64(2)

        def signed(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                shingles = shingle_set(text.as_py(), words)
                if not len(shingles) or doc_id is None:
                    yield doc_id, len(shingles), None, None
                    continue
                bands = signature(shingles)[:HASHES // rows * rows].reshape(-1, rows).astype(np.uint64) + np.uint64(1)
                mixed = ((weights + np.uint64(1)) * bands).sum(axis=1, dtype=np.uint64) + np.arange(
                    len(bands), dtype=np.uint64) * _FACTORS[0]
                mixed = (mixed ^ (mixed >> np.uint64(32))) * _FACTORS[1]
                yield doc_id, len(shingles), xxhash.xxh3_128_digest(shingles.tobytes()), mixed.view(np.int64).tolist()

        for batch in batches:
            yield from arrow_batches(signed(batch), SIGNED)

    signed = stage.put(texts.mapInArrow(sign, from_arrow_schema(SIGNED)), "signed")
    classes = signed.where("set_key is not null").groupBy("set_key").agg(F.min("doc_id").alias("leader"))
    leaders = signed.join(classes, "set_key").where("doc_id = leader")

    buckets = leaders.select("leader", F.explode("bands").alias("band"))
    shared = buckets.groupBy("band").agg(F.min("leader").alias("a"), F.max("leader").alias("z")).where("a < z")
    near = buckets.join(shared, "band").where("leader <> a").select("a", F.col("leader").alias("b")).distinct()
    clusters = stage.put(
        connected_components(near, stage).join(
            leaders.select(F.col("leader").alias("node"), "n_shingles").distinct(), "node"), "clusters")
    cells = stage.put(_cells(clusters), "cells")
    links = stage.put(_cell_links(texts, cells, words, percent, miss), "links")

    groups = connected_components(links, stage).withColumnRenamed("node", "leader")
    members = classes.join(groups, "leader", "left").select(
        "set_key", F.coalesce("component", "leader").alias("class_id"))
    return (signed.join(members, "set_key", "left")
            .withColumn("component_id", F.coalesce("class_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def _cells(clusters: DataFrame) -> DataFrame:
    """Which documents to compare: every cluster is one cell, or two blocks of a large one are."""
    sizes = clusters.groupBy("component").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK_DOCUMENTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    other = F.col("other")
    return (clusters.join(sizes, "component")
            .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("node", F.xxhash64("component", F.least("mine", other), F.greatest("mine", other)).alias("cell"),
                    (F.col("mine") > other).cast("int").alias("side")))


def _cell_links(texts: DataFrame, cells: DataFrame, words: int, percent: int, miss: float) -> DataFrame:
    """Confirmed links within every cell.

    Few documents are in a cell at all. Up to ``MOST_BROADCAST`` of them are picked out where the
    texts are read; beyond that, texts are shuffled to meet their cells.
    """
    if cells.count() <= MOST_BROADCAST:
        cells = F.broadcast(cells)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))

        def links() -> Iterator[tuple]:
            for _, cell in groupby(rows, itemgetter(0)):
                members = {node: (side, text) for _, side, node, text in cell}
                ids = list(members)
                if len(ids) > 1:
                    sets = [shingle_set(text, words) for _, text in members.values()]
                    for i, j in linked_pairs(sets, np.array([side for side, _ in members.values()]), percent, miss):
                        yield ids[i], ids[j]

        yield from arrow_batches(links(), LINKS)

    return (texts.join(cells, F.col("node") == F.col("doc_id")).select("cell", "side", "node", "text")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, from_arrow_schema(LINKS)))
