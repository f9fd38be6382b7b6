"""Removal of passages that repeat anywhere in a corpus, byte for byte."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.anchors import GRAM, segments
from habitcast.llm.common import arrow_batches, prepare_workers
from habitcast.llm.suffix_array import suffix_array
from habitcast.session import Stage

# A text is known by its id and 79 bits of its SHA-256: 64 in ``twin``, 15 in every place. A place is
# one long: those 15 bits, the first start (34), the distance to the anchor (7) and the number of
# starts less one (7). In order of key, twin and place, earlier strings come first.
START, CHECK = 14, 48
#: Ranges of the anchor's distance that are looked at apart when strings are thinned out.
RANGES = 4
WHERE = [("key", pa.int64()), ("twin", pa.int64()), ("place", pa.int64())]
PLACES = pa.schema([("anchor", pa.int64()), ("digest", pa.int64()), *WHERE])
SORTED = pa.schema([("anchor", pa.int64()), *WHERE, ("compare", pa.bool_())])
STRINGS = pa.schema([("anchor", pa.int64()), *WHERE, ("string", pa.binary())])
SPANS = pa.schema(WHERE)
#: Strings under one anchor beyond which each of their substrings is dealt out by itself.
CROWDED = 4_096
#: Segments held at a time when a task drops repeats of its own, and bytes sorted at a time.
HELD, SORTED_BYTES = 1 << 18, 1 << 18


def _batch(schema: pa.Schema, *columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _places(length: int):
    """Segments of every text. Repeats within a task are settled there: their digest is 0."""

    def settle(held: list[tuple]) -> pa.RecordBatch:
        anchor, digest, doc, twin, place = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort((place, twin, doc, digest, anchor))
        anchor, digest, doc, twin, place = (c[order] for c in (anchor, digest, doc, twin, place))
        first = np.ones(len(anchor), dtype=bool)
        first[1:] = (anchor[1:] != anchor[:-1]) | (digest[1:] != digest[:-1])
        source = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        same = (doc == doc[source]) & (twin == twin[source]) & (place == place[source])
        # settled ones only travel on; any even deal will do
        anchor = np.where(same, anchor, doc * 0x2545F4914F6CDD1D + place * 0x1B873593)
        keep = first | ~same
        return _batch(PLACES, *(c[keep] for c in (anchor, np.where(same, digest | 1, 0), doc, twin, place)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for doc, twin, check, text in zip(*(c.to_pylist() for c in batch.columns[:3]), batch.column(3)):
                for start, starts, anchor, away, digest in segments(text.as_py(), length):
                    held.append((anchor, digest, np.full(len(start), doc), np.full(len(start), twin),
                                 check << CHECK | start << START | away << 7 | starts - 1))
                    size += len(start)
                if size >= HELD:
                    yield settle(held)
                    held, size = [], 0
        if held:
            yield settle(held)

    return run


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From segments sorted by anchor, digest and place: repeats, and those to compare.

    A segment whose digest occurred earlier repeats as a whole. The first segments of different
    digests under one anchor may share some strings and have to be compared. Anchors met once are
    dropped. Only the last row and one undecided row are carried from batch to batch.
    """
    last = np.zeros((5, 0), dtype=np.int64)  # the first row of the current digest
    waiting = np.zeros((5, 0), dtype=np.int64)  # the only digest of the current anchor so far
    crowded = None
    for batch in batches:
        rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
        settled = rows[:, rows[1] == 0]
        if settled.shape[1]:
            yield _batch(SORTED, settled[0], *settled[2:], np.zeros(settled.shape[1], dtype=bool))
        rows = np.concatenate([last, rows[:, rows[1] != 0]], axis=1)
        if not rows.shape[1]:
            continue
        first = np.ones(rows.shape[1], dtype=bool)
        first[1:] = (rows[:2, 1:] != rows[:2, :-1]).any(axis=0)
        source = np.maximum.accumulate(np.where(first, np.arange(len(first)), 0))
        again = (rows[2:] != rows[2:, source]).any(axis=0)
        yield _batch(SORTED, *rows[[0, 2, 3, 4]][:, again], np.zeros(again.sum(), dtype=bool))
        first[:last.shape[1]] = False
        last = rows[:, source[-1:]]
        new = np.concatenate([waiting, rows[:, first]], axis=1)
        if not new.shape[1]:
            continue
        near = np.concatenate([[False], new[0, 1:] == new[0, :-1], [False]])
        several = near[1:] | near[:-1]
        if crowded is not None:
            several |= new[0] == crowded
        yield _batch(SORTED, *new[[0, 2, 3, 4]][:, several], np.ones(several.sum(), dtype=bool))
        waiting = new[:, -1:] if not several[-1] else new[:, :0]
        crowded = int(new[0, -1]) if several[-1] else None


def earlier_strings(strings: Sequence[bytes], order: Sequence[tuple[int, int, int]],
                    length: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(string, first start, starts)`` of ``length``-byte substrings that also start earlier.

    ``order`` ranks the strings by where they stand in the corpus. One suffix array over all
    strings brings equal substrings together; of each run of equals, the earliest stays.
    """
    if len(strings) < 2:
        return
    text = b"\xff".join(strings) + b"\xff"  # no UTF-8 text holds this byte
    sizes = np.array([len(s) + 1 for s in strings])
    owner = np.repeat(np.arange(len(strings)), sizes)
    offset = np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    rank = np.empty(len(strings), dtype=np.int64)
    rank[sorted(range(len(strings)), key=order.__getitem__)] = np.arange(len(strings))
    found = np.array(suffix_array(text))
    found = found[offset[found] < sizes[owner[found]] - length]
    if len(found) < 2:
        return
    view = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, np.uint8), length)
    differs = np.concatenate([(view[a] != view[b]).any(axis=1) for a, b in (
        (found[i + 1:i + 65_537], found[i:i + 65_536][:len(found) - i - 1]) for i in range(0, len(found) - 1, 65_536))])
    runs = np.concatenate([[0], np.flatnonzero(differs) + 1])
    place = rank[owner[found]] * (1 << 32) + offset[found]
    least = np.repeat(np.minimum.reduceat(place, runs), np.diff(np.append(runs, len(found))))
    gone = np.sort(found[place != least])
    cuts = np.flatnonzero(np.diff(gone) != 1) + 1
    for run in np.split(gone, cuts) if len(gone) else ():
        yield int(owner[run[0]]), int(offset[run[0]]), len(run)


def thin_out(rows: list[tuple], length: int) -> list[tuple[tuple[int, int, int], int, bytes]]:
    """The parts of strings that may hold a ``length``-byte substring of another one: (order, start, part).

    Substrings whose anchor lies about equally far in have most of their bytes in common. Where no
    other string under the anchor has those bytes, none of these substrings can repeat.
    """
    step = -(-(length - GRAM + 1) // RANGES)
    cores, seen = [], Counter()
    for anchor, _, _, place, string in rows:
        away, starts = place >> 7 & 127, (place & 127) + 1
        own = [(anchor, near, string[away - near:away - near - step + 1 + length])
               for near in range(0, length - GRAM + 1, step) if away - starts + 1 - step < near <= away]
        seen.update(own)
        cores.append(own)
    out = []
    for (_, doc, twin, place, string), own in zip(rows, cores):
        away, last = place >> 7 & 127, place & 127
        shared = [key[1] for key in own if seen[key] > 1]
        if shared:
            first, last = max(0, away - shared[-1] - step + 1), min(last, away - shared[0])
            out.append(((doc, twin, place), (place >> START & (1 << CHECK - START) - 1) + first, string[first:last + length]))
    return out


def _compare(length: int):
    """Spans of strings sorted by anchor and place that also start earlier; whole anchors are sorted together.

    Where a row is stored several times, its strings arrive as often, side by side, and count once.
    Strings of ``length`` bytes that equal the one before them repeat it and need not be held.
    """

    def settle(held: list[tuple]) -> pa.RecordBatch:
        orders, starts, strings = zip(*held) if (held := thin_out(held, length)) else ((), (), ())
        out = [(*orders[i][:2], orders[i][2] >> CHECK << CHECK | starts[i] + first << START | n - 1)
               for i, first, n in earlier_strings(strings, orders, length)]
        return _batch(SPANS, *(np.array(c, dtype=np.int64) for c in (zip(*out) if out else ((), (), ()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            again: list[tuple] = []
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= SORTED_BYTES and row[0] != held[-1][0]:
                    yield settle(held)
                    held, size = [], 0
                if held and row[:4] == held[-1][:4]:
                    continue
                if held and len(row[4]) == length and row[0] == held[-1][0] and row[4] == held[-1][4]:
                    again.append(row[1:4])
                    continue
                held.append(row)
                size += len(row[4])
            if again:
                yield _batch(SPANS, *np.array(again, dtype=np.int64).T)
        if held:
            yield settle(held)

    return run


def _strings(length: int):
    """The strings at the wanted places. Under crowded anchors, each substring goes by its own hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc, twin, wanted, text in zip(*(c.to_pylist() for c in batch.columns[:2]), *batch.columns[2:]):
                text = text.as_py()
                for anchor, place, crowded in zip(*(wanted.values.field(i).to_pylist() for i in range(3))):
                    start = place >> START & (1 << CHECK - START) - 1
                    if not crowded:
                        yield anchor, doc, twin, place, text[start:start + (place & 127) + length]
                        continue
                    for i in range((place & 127) + 1):  # one start, i bytes nearer to the anchor
                        string = text[start + i:start + i + length]
                        key = int.from_bytes(blake2b(string, digest_size=8).digest(), "little", signed=True)
                        yield key, doc, twin, (place >> 7 << 7) + (i << START) - (i << 7), string

        for batch in batches:
            yield from arrow_batches(rows(batch), STRINGS)

    return run


def _cut(length: int, readable: bool):
    """A column function: text bytes and places to ``(removed runs, what is kept)``, as bytes or ``readable`` text.

    Text is decoded here, as another Python function would take a second worker process for every task.
    """

    def cut(texts: pd.Series, places: pd.Series) -> pd.DataFrame:
        out = []
        for text, found in zip(texts, places):
            removed: list[list[int]] = []
            for place in sorted(found) if found is not None else ():
                start = int(place) >> START & (1 << CHECK - START) - 1
                end = start + (int(place) & 127) + length
                if removed and start <= removed[-1][1]:
                    removed[-1][1] = max(end, removed[-1][1])
                else:
                    removed.append([start, end])
            edges = [0, *(x for span in removed for x in span), len(text)]
            kept = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))
            out.append((removed, kept.decode("utf-8", "ignore") if readable else kept))
        return pd.DataFrame(out, columns=["removed", "kept"])

    return F.pandas_udf(cut, f"removed array<array<long>>, kept {'string' if readable else 'binary'}")


def remove_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a ``length``-byte string that also starts earlier.

    Earlier means a smaller ``doc_id``, or the same document and an earlier start. Texts are UTF-8
    bytes; matches never cross documents and are judged on the input. Returns ``(doc_id, n_bytes,
    removed, kept)``: the size of the text, the removed runs ``[start, end)`` and the bytes left.

    Equal strings contain the same anchor, so texts are cut into segments by anchor and only short
    digests of those are shuffled. Whole repeated segments need no further look. Where different
    segments share an anchor, their bytes are fetched and a suffix array tells which strings repeat.
    If very many do, as around a common line, each of their strings is dealt out by its own hash, so
    no task has to hold them all.

    ``length`` lies between the anchors' 48 bytes and 175, the longest distance that a place records.

    Null texts count as empty. Rows without an id come before all others. Copies of a row (same id
    and text) are one document and all get its result; different texts that share an id are ordered by hash.
    """
    kept = _with_cuts(docs.select("doc_id", "text"), length)
    return kept.select("doc.doc_id", F.octet_length("data").cast("long").alias("n_bytes"), "cut.removed", "cut.kept")


def without_repeats(docs: DataFrame, length: int = 100) -> DataFrame:
    """``docs`` with all its columns and rows, and repeats cut out of ``text`` by :func:`remove_repeats`.

    Characters that a cut goes through are dropped. Texts without repeats stay as they are, null
    ones included.
    """
    kept = _with_cuts(docs, length, readable=True)
    text = F.when(F.size("cut.removed") == 0, F.col("doc.text")).otherwise(F.col("cut.kept"))
    return kept.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns])


def _with_cuts(docs: DataFrame, length: int, readable: bool = False) -> DataFrame:
    """Each row as ``doc``, with its text's bytes ``data`` and ``cut`` (removed runs, kept bytes or text)."""
    if not GRAM <= length < GRAM + 128:
        raise ValueError(f"length must lie between {GRAM} and {GRAM + 127}, not {length}")
    spark = docs.sparkSession
    prepare_workers(spark)
    stage = Stage(spark, "passages")
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    key = F.coalesce(F.col("doc_id").cast("long"), F.lit(-1 << 63)).alias("key")
    sha = F.sha2(data, 256)
    twin = F.conv(F.substring(sha, 1, 16), 16, -10).cast("long").alias("twin")
    check = F.shiftright(F.conv(F.substring(sha, 17, 4), 16, 10).cast("long"), 1).alias("check")
    whole = docs.select(key, twin, check, data.alias("data"), F.struct(*docs.columns).alias("doc"))
    texts = whole.select("key", "twin", "check", "data")

    places = texts.mapInArrow(_places(length), from_arrow_schema(PLACES))
    found = stage.put(places.repartition("anchor").sortWithinPartitions("anchor", "digest", *SPANS.names)
                      .mapInArrow(_repeats, from_arrow_schema(SORTED)), "places")
    of_text = F.shiftright("place", CHECK).alias("check")
    compare = found.where("compare")
    crowds = compare.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    wanted = (compare.join(crowds, "anchor", "left").groupBy("key", "twin", of_text)
              .agg(F.collect_list(F.struct("anchor", "place", F.col("crowded").isNotNull())).alias("wanted")))
    strings = (texts.join(wanted, ["key", "twin", "check"]).select("key", "twin", "wanted", "data")
               .mapInArrow(_strings(length), from_arrow_schema(STRINGS)))
    shared = stage.put(strings.repartition("anchor").sortWithinPartitions("anchor", *SPANS.names)
                       .mapInArrow(_compare(length), from_arrow_schema(SPANS)), "shared")
    spans = (found.where("not compare").select(*SPANS.names).union(shared)
             .groupBy("key", "twin", of_text).agg(F.collect_list("place").alias("places")))
    return whole.join(spans, ["key", "twin", "check"], "left").select(
        "doc", "data", _cut(length, readable)("data", "places").alias("cut"))
