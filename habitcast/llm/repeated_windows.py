"""Removal of word windows that occur more than once in a corpus, with a count-min prefilter."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import prepare_workers
from habitcast.llm.hashed_words import BLANK, HashedWords, bitmap, in_bitmap, mix, over_windows, window_hashes

#: White space: the space and the control characters from tab to carriage return.
KINDS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)]).astype(np.uint8) * BLANK
#: Counters of the largest sketch (one bit each, once merged), and rows of counters.
MOST_CELLS, ROWS = 1 << 28, 2
#: Windows that a task compares at a time before it sends them on.
HELD = 1 << 19
# ``windows`` is 0 for a window still to be compared, -1 for one that stands for others known to
# repeat, and otherwise the length of a run of windows known to repeat.
PLACES = pa.schema([("high", pa.int64()), ("low", pa.int32()), ("doc", pa.int64()), ("twin", pa.int32()),
                    ("place", pa.int32()), ("windows", pa.int32())])
RUNS = pa.schema(list(PLACES)[2:])
CELLS = pa.schema([("cell", pa.int32()), ("n", pa.int32())])


def _batch(schema: pa.Schema, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


class _Windows:
    """The windows of a batch of texts. Each is known by its core, the run of words of least hash in it."""

    def __init__(self, texts: pa.Array, width: int):
        self.words = HashedWords(texts, KINDS)
        core, row = max(1, width // 3), self.words.row
        self.cores = window_hashes(self.words.hashes, core)
        self.whole = row[width - 1:] == row[:max(0, len(row) - width + 1)]
        self.least = over_windows(self.cores, width - core + 1, np.minimum)
        self._around = width - core

    def counted(self) -> np.ndarray:
        """The core of every window, once for each place where it stands."""
        if not len(self.least):
            return self.least
        edge = np.zeros(self._around, dtype=np.uint64)
        covered = np.concatenate([edge, np.where(self.whole, self.least, np.uint64(0)), edge])
        return self.cores[over_windows(covered, self._around + 1, np.maximum) == self.cores]


def _cells(values: np.ndarray, size: int) -> list[np.ndarray]:
    """The counter of each value in every row of the sketch."""
    row = size // ROWS
    return [(values >> np.uint64(30 * i) & np.uint64(row - 1)) + np.uint64(row * i) for i in range(ROWS)]


def _sketch(width: int, size: int):
    """The counters that a task's windows raise. Two is all that is asked for, so counts end there."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(_Windows(batch.column(0), width).counted())
            n += len(held[-1])
            if n >= HELD:
                yield count(held)
                held, n = [], 0
        if n:
            yield count(held)

    def count(held: list[np.ndarray]) -> pa.RecordBatch:
        cells, n = np.unique(np.concatenate(_cells(np.concatenate(held), size)), return_counts=True)
        return _batch(CELLS, cells, np.minimum(n, 2))

    return run


def _same(rows: np.ndarray, columns: slice) -> np.ndarray:
    """Whether each column of ``rows`` but the first equals the one before it."""
    return (rows[columns, 1:] == rows[columns, :-1]).all(axis=0)


def settle(rows: np.ndarray) -> pa.RecordBatch:
    """From a task's windows (high, low, doc, twin, place): runs known to repeat, and one row of every other window.

    Of windows found to repeat here, one row goes on for the sake of windows elsewhere, so no more
    than one row a task meets in a group, however common a window is.
    """
    rows = rows[:, np.lexsort(rows[::-1])]
    new = np.ones(rows.shape[1], dtype=bool)
    new[1:] = ~_same(rows, slice(0, 5))
    rows = rows[:, new]  # rows stored several times count once
    first = np.ones(rows.shape[1], dtype=bool)
    first[1:] = ~_same(rows, slice(0, 2))
    several = ~(first & np.append(first[1:], True))
    again = rows[2:, several]
    again = again[:, np.lexsort(again[::-1])]
    starts = np.ones(again.shape[1], dtype=bool)
    starts[1:] = ~(_same(again, slice(0, 2)) & (again[2, 1:] == again[2, :-1] + 1))
    at = np.flatnonzero(starts)
    runs = again[:, at]
    length = np.diff(np.append(at, again.shape[1]))
    anywhere = mix((runs[0] ^ runs[1] + runs[2]).view(np.uint64)).view(np.int64)
    out = np.concatenate([np.stack([anywhere, length * 0, *runs, length]),
                          np.concatenate([rows[:, first], -several[None, first].astype(np.int64)])], axis=1)
    return _batch(PLACES, *out)


def _places(width: int, size: int, sketch):
    """Windows that the sketch takes for repeated, compared within the task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, held, n = sketch.value, [], 0
        for batch in batches:
            doc, twin = (batch.column(i).to_numpy() for i in (1, 2))
            windows = _Windows(batch.column(0), width)
            if not len(windows.least):
                continue
            likely = windows.whole.copy()
            for cells in _cells(windows.least, size):
                likely &= in_bitmap(bits, cells)
            at = np.flatnonzero(likely)
            row, hashes = windows.words.row, windows.words.hashes
            first = np.searchsorted(row, np.arange(len(batch)))
            high = window_hashes(hashes, width)[at].view(np.int64)
            low = (window_hashes(mix(hashes + np.uint64(1)), width)[at] >> np.uint64(33)).view(np.int64)
            held.append(np.stack([high, low, doc[row[at]], twin[row[at]], at - first[row[at]]]))
            n += len(at)
            if n >= HELD:
                yield settle(np.concatenate(held, axis=1))
                held, n = [], 0
        if n:
            yield settle(np.concatenate(held, axis=1))

    return run


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From windows in order of their words: those that stand in two places or more.

    Of a window that goes on in the next batch, only one row is carried along.
    """
    carried = np.zeros((6, 0), dtype=np.int64)
    for batch in batches:
        rows = np.stack([c.to_numpy().astype(np.int64) for c in batch.columns])
        known = rows[5] > 0
        if known.any():
            yield _batch(RUNS, *rows[2:, known])
        rows = np.concatenate([carried, rows[:, ~known]], axis=1)
        if not rows.shape[1]:
            continue
        first = np.ones(rows.shape[1], dtype=bool)
        first[1:] = ~_same(rows, slice(0, 2))
        at = np.flatnonzero(first)
        source = np.repeat(at, np.diff(np.append(at, rows.shape[1])))
        differs = (rows[2:5] != rows[2:5, source]).any(axis=0) | (rows[5] < 0)
        repeated = np.logical_or.reduceat(differs, at)
        found = rows[:, repeated[np.cumsum(first) - 1] & (rows[5] == 0)]
        yield _batch(RUNS, *found[2:5], np.ones(found.shape[1]))
        carried = rows[:, at[-1:]]
        carried[5] = -1 if repeated[-1] else 0


def _without(width: int):
    """A column function: text bytes and runs of windows to the words left."""

    def cut(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, runs):
            words = text.split()
            n = len(words)
            if found is not None and len(found):
                edges = np.zeros(n + 1, dtype=np.int64)
                place, length = np.array([(r["place"], r["windows"]) for r in found]).T
                np.add.at(edges, place, 1)
                np.add.at(edges, place + length + width - 1, -1)
                words = [w for w, covered in zip(words, np.cumsum(edges)) if not covered]
            out.append((n, n - len(words), b" ".join(words).decode("utf-8", "replace")))
        return pd.DataFrame(out, columns=["n_words", "n_removed", "kept"])

    return F.pandas_udf(cut, "n_words long, n_removed long, kept string")


def remove_repeated_windows(docs: DataFrame, width: int = 35) -> DataFrame:
    """Remove every word covered by ``width`` consecutive words that also start anywhere else.

    Words are runs of anything but white space (space, tab to carriage return) and are compared
    unchanged. All places of a repeated window lose it, the first included; windows never cross
    documents and are judged on the input. Returns ``(doc_id, n_words, n_removed, kept)``, with the
    words left joined by single spaces.

    A first pass counts in a count-min sketch: each task fills its own counters, and their sums
    never fall below the true count. A window is counted under its core, the third of its words
    with the least hash, which occurs at least as often as the window. A second pass sends on only
    windows whose estimate is two or more, and groups them by 95 bits of hash. The sketch grows
    with the corpus up to ``MOST_CELLS`` bits; a corpus that overfills it has more windows
    compared, with the same result.

    Null texts count as empty. Rows that repeat both id and text are one document and all get its
    result; rows without an id are told apart by their text.
    """
    if width < 1:
        raise ValueError(f"width must be 1 or more, not {width}")
    spark = docs.sparkSession
    prepare_workers(spark)
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data")
    texts = docs.select("doc_id", data).withColumns(
        {"doc": F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("data")), "twin": F.hash("data")})
    n_bytes = texts.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    size = min(MOST_CELLS, max(1 << 16, 1 << (n_bytes // 16).bit_length()))

    counters = texts.select("data").mapInArrow(_sketch(width, size), from_arrow_schema(CELLS))
    sketch = spark.sparkContext.broadcast(
        bitmap(counters.groupBy("cell").agg(F.sum("n").alias("n")).where("n > 1"), size))
    places = texts.select("data", "doc", "twin").mapInArrow(_places(width, size, sketch), from_arrow_schema(PLACES))
    runs = (places.repartition("high", "low").sortWithinPartitions("high", "low", "windows", "doc", "twin", "place")
            .mapInArrow(_repeated, from_arrow_schema(RUNS))
            .groupBy("doc", "twin").agg(F.collect_list(F.struct("place", "windows")).alias("runs")))
    left = texts.join(runs, ["doc", "twin"], "left").select("doc_id", _without(width)("data", "runs").alias("left"))
    return left.select("doc_id", "left.*")
