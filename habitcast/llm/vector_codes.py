"""Compression of vectors into one short code per part, with exact nearest-entry search by bitmasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from habitcast.llm.common import prepare_workers

#: Integer components beyond this would let squared distances outgrow 64 bits.
LARGEST = 1 << 27
SUMS = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("at", pa.int32()), ("total", pa.int64()), ("n", pa.int64())])
#: Vectors looked up at a time.
BLOCK = 2_048


class EntryIndex:
    """Codebook entries sorted along every dimension, each place with a mask of the entries before it.

    Two masks of one dimension, the ends of a range, differ in exactly the entries within it, 64 to
    a word. What the ranges of all dimensions have in common are the entries in a box.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        n, dims = entries.shape
        order = np.argsort(entries, axis=0, kind="stable").T
        self.sorted = np.take_along_axis(entries.T, order, axis=1)
        one = np.zeros((dims, n + 1, -(-n // 64)), dtype=np.uint64)
        np.put_along_axis(one[:, 1:], (order >> 6)[..., None], np.uint64(1) << (order & 63).astype(np.uint64)[..., None], axis=2)
        self.before = np.bitwise_or.accumulate(one, axis=1)
        gaps = np.square(entries[:, None] - entries[None, :]).sum(axis=2) if n <= 1_024 else np.array([[1]])
        near = np.where(gaps > 0, gaps, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        self.radius = max(1, int(np.sqrt(np.median(near)))) if (near < np.iinfo(np.int64).max).any() else 1

    def inside(self, vectors: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (vector, entry) where no coordinate differs by more than the vector's radius."""
        masks = None
        for column, places, before in zip(vectors.T, self.sorted, self.before):
            low, high = np.searchsorted(places, column - radius), np.searchsorted(places, column + radius, side="right")
            within = before[high] ^ before[low]
            masks = within if masks is None else masks & within
        bits = np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of every vector, the first of equals, and its squared distance.

        An entry outside the box is farther away than the radius. So a best entry within the radius
        is the nearest one for certain. Where the best lies farther out, its distance is the next
        radius and settles the vector; where the box is empty, the radius doubles.
        """
        code, error = np.zeros(len(vectors), dtype=np.int64), np.full(len(vectors), np.iinfo(np.int64).max)
        open_, radius = np.arange(len(vectors)), np.full(len(vectors), self.radius, dtype=np.int64)
        while len(open_):
            row, entry = self.inside(vectors[open_], radius)
            distance = np.square(vectors[open_[row]] - self.entries[entry]).sum(axis=1)
            order = np.lexsort((entry, distance, row))
            first = order[np.unique(row[order], return_index=True)[1]]
            code[open_[row[first]]], error[open_[row[first]]] = entry[first], distance[first]
            best = error[open_]
            some = best < np.iinfo(np.int64).max
            left = ~some | (best > radius * radius)
            wider = np.where(some, np.ceil(np.sqrt(best.astype(float))).astype(np.int64) + 1, radius * 2)
            open_, radius = open_[left], wider[left]
        return code, error


def _whole(batch: pa.RecordBatch, dims: int) -> np.ndarray:
    """The integer components of a batch, one vector a row."""
    return batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dims)


def _nearest(vectors: np.ndarray, indexes: list[EntryIndex], edges: list[int]) -> Iterator[tuple]:
    """Blocks of (first row, part, that part of the vectors, codes, errors)."""
    for at in range(0, len(vectors), BLOCK):
        for part, (index, a, b) in enumerate(zip(indexes, edges, edges[1:])):
            block = vectors[at:at + BLOCK, a:b]
            yield at, part, block, *index.nearest(block)


def _sums(books, edges: list[int]):
    """Sums and counts of the parts assigned to each entry, added up within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [EntryIndex(book) for book in books.value]
        total = [np.zeros(book.entries.shape, dtype=np.int64) for book in indexes]
        n = [np.zeros(len(book.entries), dtype=np.int64) for book in indexes]
        for batch in batches:
            for _, part, block, code, _ in _nearest(_whole(batch, edges[-1]), indexes, edges):
                np.add.at(total[part], code, block)
                n[part] += np.bincount(code, minlength=len(n[part]))
        for part in range(len(indexes)):
            entry, at = np.nonzero(np.broadcast_to(n[part][:, None] > 0, total[part].shape))
            yield pa.RecordBatch.from_arrays([
                pa.array(np.full(len(entry), part), pa.int32()), pa.array(entry, pa.int32()), pa.array(at, pa.int32()),
                pa.array(total[part][entry, at]), pa.array(n[part][entry])], schema=SUMS)

    return run


def _codes(books, edges: list[int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [EntryIndex(book) for book in books.value]
        for batch in batches:
            vectors = _whole(batch, edges[-1])
            codes = np.zeros((len(vectors), len(indexes)), dtype=np.int64)
            errors = np.zeros(len(vectors), dtype=np.int64)
            for at, part, block, code, error in _nearest(vectors, indexes, edges):
                codes[at:at + len(block), part] = code
                errors[at:at + len(block)] += error
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(list(codes), pa.list_(pa.int64())), pa.array(errors)],
                names=["vec_id", "label", "codes", "error"])

    return run


def usable(embedding: Column) -> Column:
    """Whether a vector exists and all its components are finite numbers."""
    return embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def compress_vectors(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1_024) -> tuple[DataFrame, list[np.ndarray]]:
    """Replace every part of every vector by the number of its nearest codebook entry.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``. Components x become floor(scale * x),
    and vectors are cut into ``parts`` consecutive parts. Each part's codebook starts as that part
    of the ``entries`` vectors with the smallest ids. Every round assigns all parts of all vectors
    to their nearest entries (squared distance, the first of equals) and moves each entry to the
    floored mean of its parts; unused entries stay. Returns ``(vec_id, label, codes, error)``, with
    squared distances summed over parts, and the codebooks, one matrix each.

    Only sums for each entry reach the driver, and only codebooks are broadcast.

    Rows whose vector is null, empty, or holds null or non-finite components are left out, as are
    vectors of another length than the one with the smallest id. Repeated rows each count and each
    get a code; a null id comes last. Raises ``ValueError`` where fewer components than parts
    exist, and fails on components beyond ``LARGEST / scale``, whose errors would not fit 64 bits.
    """
    spark = vectors.sparkSession
    prepare_workers(spark)
    x = F.col("embedding").cast("array<double>")
    whole = F.transform("x", lambda v: F.when(F.abs(v) * scale < LARGEST, F.floor(v * scale)).otherwise(
        F.raise_error(F.lit(f"vector components must be below {LARGEST // scale} in size")).cast("long")))
    kept = vectors.select(x.alias("x"), F.col("vec_id").cast("long"), "label").where(usable(F.col("x")) & (F.size("x") > 0))
    kept = kept.withColumn("x", whole)
    order = (F.asc_nulls_last("vec_id"), F.asc("x"))
    first = kept.orderBy(*order).limit(1).collect()
    dims = len(first[0]["x"]) if first else parts
    if dims < parts:
        raise ValueError(f"vectors of {dims} components cannot be cut into {parts} parts")
    kept = kept.where(F.size("x") == dims)
    first = kept.orderBy(*order).limit(entries).collect()
    edges = [i * dims // parts for i in range(parts + 1)]
    start = np.array([r["x"] for r in first], dtype=np.int64).reshape(-1, dims)
    books = [start[:, a:b].copy() for a, b in zip(edges, edges[1:])]
    for _ in range(rounds if first else 0):
        sums = (kept.select("x").mapInArrow(_sums(spark.sparkContext.broadcast(books), edges), from_arrow_schema(SUMS))
                .groupBy("part", "entry", "at").agg(F.sum("total"), F.sum("n")).collect())
        for part, entry, at, total, n in sums:
            books[part][entry, at] = total // n
    schema = StructType([*kept.schema.fields[1:], StructField("codes", ArrayType(LongType())), StructField("error", LongType())])
    return kept.mapInArrow(_codes(spark.sparkContext.broadcast(books), edges), schema), books


def codebook_text(books: list[np.ndarray]) -> str:
    """All components of all entries in order, as decimal numbers joined by commas."""
    return ",".join(str(x) for book in books for x in book.ravel().tolist())
