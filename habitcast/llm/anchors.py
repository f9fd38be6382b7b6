"""Cutting byte strings at anchors, so that equal passages meet wherever they occur."""

from __future__ import annotations

from functools import cache

import numpy as np

#: Length of the short strings that serve as anchors, and window starts handled at a time.
GRAM, STRETCH = 48, 1 << 20
_ODD = np.uint64(0x9E3779B97F4A7C15)
_POSITION = np.uint64((1 << 21) - 1)


@cache
def _byte_values() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


@cache
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_ODD), -1, 1 << 64))
    out = []
    for base in (_ODD, inverse):
        powers = np.full(n, base, dtype=np.uint64)
        powers[0] = 1
        out.append(np.multiply.accumulate(powers))
    return out[0], out[1]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _joined(values: np.ndarray, length: int, join) -> np.ndarray:
    """``join`` over every run of ``length`` neighbours, doubling the run and overlapping the last two."""
    span = 1
    while span * 2 <= length:
        values = join(values[:-span], values[span:])
        span *= 2
    return join(values[:len(values) - (length - span)], values[length - span:]) if length > span else values


def segments(text: bytes, length: int):
    """Cut the starts of all ``length``-byte strings of ``text`` into runs that share an anchor.

    The anchor of a string is its ``GRAM``-byte substring of smallest hash, so equal strings have
    equal anchors at equal distances. Yields arrays ``(first start, number of starts, anchor,
    distance from the first start to the anchor, digest)``; the digest covers all bytes of the run's strings and the anchor's place in them.
    """
    forward, inverse = _powers(STRETCH + 4096)
    for at in range(0, len(text) - length + 1, STRETCH):
        data = np.frombuffer(text, np.uint8, count=min(STRETCH + length - 1, len(text) - at), offset=at)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_byte_values()[data] * forward[:len(data)])])
        grams = _mix((sums[GRAM:] - sums[:-GRAM]) * inverse[:len(data) - GRAM + 1])
        ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
        place = (_joined(ranked, length - GRAM + 1, np.minimum) & _POSITION).astype(np.int64)
        first = np.concatenate([[0], np.flatnonzero(place[1:] != place[:-1]) + 1])
        starts = np.diff(np.append(first, len(place)))
        anchor = place[first]
        digest = _mix((sums[first + starts + length - 1] - sums[first]) * inverse[first]
                      + (anchor - first).astype(np.uint64) * np.uint64(0xBF58476D1CE4E5B9) + starts.astype(np.uint64))
        yield first + at, starts, grams[anchor].view(np.int64), anchor - first, digest.view(np.int64)
