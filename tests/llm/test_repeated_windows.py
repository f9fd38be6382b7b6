"""Removal of repeated word windows against brute force. All texts are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest

from habitcast.llm import repeated_windows
from habitcast.llm.hashed_words import window_hashes

ROWS = "doc_id long, text string, lang string, kept string, data string"


def words(n, seed, syllables=("ka", "lo", "mi", "ru", "te", "so", "ba", "ne")):
    draw = random.Random(seed)
    return ["".join(draw.choices(syllables, k=draw.randint(2, 4))) for _ in range(n)]


def by_force(rows, width):
    texts = {(doc_id, text): (text or "").encode().split() for doc_id, text in rows}
    seen = Counter(tuple(w[i:i + width]) for w in texts.values() for i in range(len(w) - width + 1))
    out = {}
    for key, w in texts.items():
        gone = {j for i in range(len(w) - width + 1) if seen[tuple(w[i:i + width])] > 1 for j in range(i, i + width)}
        out[key] = (len(w), len(gone), b" ".join(x for i, x in enumerate(w) if i not in gone).decode())
    return out


@pytest.fixture(scope="module")
def rows():
    shared, base, line = words(60, 1), words(300, 2), words(35, 3)
    out = [(i, " ".join(words(40, 100 + i) + shared[i % 20:] + ["\t\n"] + words(30, 200 + i))) for i in range(40)]
    out += [(100 + i, " ".join(base[:150] + [f"new{i}"] + base[151:])) for i in range(20)]  # near copies
    out += [(200 + i, " ".join(words(9, 300 + i) + line + words(9, 400 + i))) for i in range(150)]  # one common line
    out += [(400, " ".join(["again"] * 80)), (401, " ".join(words(34, 5))), (402, " ".join(words(34, 5)))]
    out += [(403, " ".join(words(50, 6) + words(50, 6))), (404, "é  x " * 40), (405, "x" * 300_000)]
    out += [(None, " ".join(words(80, 7))), (None, " ".join(words(50, 7) + words(20, 8))), (None, None), (406, None)]
    out += [(407, ""), (408, " \x0b\x0c\r"), (409, " ".join(words(20_000, 9)))]
    return out + [(410, " ".join(words(90, 10)))] * 3  # a row stored three times holds nothing that occurs twice


@pytest.mark.parametrize("batch", ["7", "1000"])
def test_equals_brute_force(spark, rows, batch, monkeypatch):
    monkeypatch.setattr(repeated_windows, "HELD", 1 << 9)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    table = spark.createDataFrame([(*r, "en", "clash", "clash") for r in rows], ROWS).repartition(5)
    for width in (35, 3):
        found = repeated_windows.remove_repeated_windows(table, width).collect()
        expected = by_force(rows, width)
        assert sorted((r["doc_id"] or -1, *r[1:]) for r in found) == sorted((k[0] or -1, *expected[k]) for k in rows)


def test_a_full_sketch_changes_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(repeated_windows, "MOST_CELLS", 128)
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = repeated_windows.remove_repeated_windows(table).collect()
    expected = by_force(rows, 35)
    assert sorted((r["doc_id"] or -1, *r[1:]) for r in found) == sorted((k[0] or -1, *expected[k]) for k in rows)


def test_empty_table(spark):
    assert repeated_windows.remove_repeated_windows(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_window_hashes_depend_on_order_and_width():
    draw = np.random.default_rng(1).integers(0, 3, 400).astype(np.uint64)
    for width in (1, 2, 3, 7, 35):
        keys = window_hashes(draw, width)
        by_key = {}
        for i, key in enumerate(keys.tolist()):
            by_key.setdefault(key, set()).add(tuple(draw[i:i + width].tolist()))
        assert len(keys) == 401 - width and all(len(v) == 1 for v in by_key.values())
        assert len(by_key) == len({tuple(draw[i:i + width].tolist()) for i in range(401 - width)})
