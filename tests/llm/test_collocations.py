"""Phrase mining against brute force. All texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from habitcast.llm import collocations


def by_force(rows, top, least, longest):
    out = []
    for lang in {r[1] or "und" for r in rows}:
        f, n = Counter(), 0
        for text, _ in [r for r in rows if (r[1] or "und") == lang]:
            lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
            for piece in re.split("[.,;:!?\n-\r]", lower):
                w = re.findall("[^ \t]+", piece)
                n += len(w)
                f.update(tuple(w[i:i + k]) for k in range(1, longest + 1) for i in range(len(w) - k + 1))
        found = []
        for p, a in f.items():
            if len(p) < 2 or a < least:
                continue
            if any(f[q] >= a for q in f if len(q) > len(p) and f[q] >= least
                   and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1))):
                continue
            score, k = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(1)
    common = [f"w{i}" for i in range(12)] + ["é", "ß\x1c"]
    phrases = ["New York City", "rare the rare", "one two three four five six", "a b", "b a", "x x", "Ça va"]
    out = []
    for i in range(300):
        text = []
        for _ in range(40):
            text.append(draw.choice(phrases[: 4 + i % 4]) if draw.random() < 0.2 else draw.choices(common, range(14, 0, -1))[0])
            text.append(draw.choice([" ", " ", " ", "\t", "  ", ", ", ".\n", "\x0b"]))
        out.append(("".join(text), ["en", "de", None][min(2, i % 4)]))
    return out + [(None, "en"), ("", "fr"), ("only once", "es"), ("x " * 3_000, "xx")]


@pytest.mark.parametrize("top,first_limit", [(5, 8), (12, 8), (2_000, 64), (2_000, 1 << 20)])
def test_equals_brute_force(spark, rows, top, first_limit, monkeypatch):
    monkeypatch.setattr(collocations, "HELD", 100)
    table = spark.createDataFrame([(t, lang, 1, "clash") for t, lang in rows], "text string, lang string, n int, phrase string")
    found = collocations.find_collocations(table, top, least=10, first_limit=first_limit, growth=8)
    assert sorted(tuple(r) for r in found.collect()) == by_force(rows, top, 10, 5)


def test_scores_beyond_64_bits_are_exact(spark):
    words = {w: i.to_bytes(8, "little") for i, w in enumerate("ab", 1)}
    table = [("en", words["a"], 3 * 10**12 + 1), ("en", words["b"], 7 * 10**11 + 3), ("en", words["a"] + words["b"], 5 * 10**11 + 9)]
    counts = spark.createDataFrame(table, "lang string, phrase binary, n long")
    totals = spark.createDataFrame([("en", 9 * 10**13 + 7)], "lang string, total long")
    assert collocations._score_cuts(counts, totals).first()["score"] == (
        1000 * table[2][2] * (9 * 10**13 + 7) // (table[0][2] * table[1][2]))


def test_empty_table(spark):
    assert collocations.find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0
