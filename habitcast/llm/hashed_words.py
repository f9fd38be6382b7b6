"""Words of whole batches of texts as 64-bit hashes, computed in NumPy without making strings."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a byte is: part of a word, between words, or the end of a run of words.
WORD, BLANK, BREAK = 0, 1, 2
#: Bytes hashed at a time; a single longer word is hashed whole.
SLICE = 1 << 20
_ODD = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread differences in any bit over all 64."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@cache
def _byte_values(lower: bool) -> np.ndarray:
    values = np.random.default_rng(11).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    if lower:
        values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    return values


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd number and of its inverse modulo 2**64."""
    out = []
    for base in (_ODD, pow(_ODD, -1, 1 << 64)):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


class HashedWords:
    """The words of a batch of texts in order: ``hashes``, the ``row`` of each and its ``run``.

    ``kinds`` says for each byte value whether it is part of a word (``WORD``), a ``BLANK`` between
    words or a ``BREAK`` that ends a run. Words of different texts never share a run. With
    ``lower``, words that differ only in the case of A-Z have the same hash.
    """

    def __init__(self, texts: pa.Array, kinds: np.ndarray, lower: bool = False):
        _, offsets, data = texts.buffers()
        bounds = (np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
                  if len(texts) else np.zeros(1, dtype=np.int64))
        data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None else np.empty(0, np.uint8)
        bounds = bounds - bounds[0]
        kind = kinds[data]
        inside = np.concatenate([[False], kind == WORD, [False]])
        cut = np.zeros(len(data) + 1, dtype=bool)
        cut[bounds] = True
        self.data = data
        self.starts = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
        self.ends = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
        self.row = np.searchsorted(bounds, self.starts, side="right") - 1
        breaks = np.flatnonzero(kind == BREAK)
        self.run = np.searchsorted(breaks, self.starts) + self.row
        self.hashes = self._hash(_byte_values(lower))

    def _hash(self, values: np.ndarray) -> np.ndarray:
        out = np.empty(len(self.starts), dtype=np.uint64)
        at = 0
        while at < len(out):
            low = self.starts[at]
            end = max(at + 1, int(np.searchsorted(self.ends, low + SLICE, side="right")))
            part = values[self.data[low:self.ends[end - 1]]]
            forward, inverse = _powers(1 << max(SLICE.bit_length() - 1, len(part).bit_length()))
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part * forward[:len(part)], out=sums[1:])
            first = self.starts[at:end] - low
            out[at:end] = (sums[self.ends[at:end] - low] - sums[first]) * inverse[first]
            at = end
        return mix(out)


def window_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` neighbours, which depends on their order."""
    if len(words) < width:
        return words[:0]
    done, span, covered, rest = None, 1, 0, width
    while True:
        if rest & 1:
            done = words if done is None else _append(done, words[covered:], span)
            covered += span
        rest >>= 1
        if not rest:
            return mix(done)
        words = _append(words, words[span:], span)
        span *= 2


def _append(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    return left[:len(right)] * np.uint64(pow(_ODD, span, 1 << 64)) + right


def over_windows(values: np.ndarray, width: int, join) -> np.ndarray:
    """``join`` (a minimum or maximum) over every run of ``width`` neighbours."""
    if len(values) < width:
        return values[:0]
    span = 1
    while span * 2 <= width:
        values = join(values[:-span], values[span:])
        span *= 2
    return join(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def bitmap(cells: DataFrame, size: int) -> np.ndarray:
    """A bitmap of ``size`` bits with those in the column ``cell`` set, as 64-bit words on the driver.

    Its size is the bound on what is collected, whatever the number of rows.
    """
    packed = cells.groupBy(F.expr("cast(cell div 64 as int)").alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(cell % 64 as int)))").alias("bits")).toArrow()
    out = np.zeros(max(1, size // 64), dtype=np.uint64)
    out[packed["word"].to_numpy()] = packed["bits"].to_numpy().view(np.uint64)
    return out


def in_bitmap(bits: np.ndarray, cells: np.ndarray) -> np.ndarray:
    """Which of ``cells`` are set in a :func:`bitmap`."""
    return (bits[cells >> np.uint64(6)] >> (cells & np.uint64(63)) & np.uint64(1)).astype(bool)
