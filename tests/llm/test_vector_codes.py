"""Vector compression against a plain search over all codebook entries."""

import hashlib

import numpy as np
import pytest

from habitcast.llm import jobs, vector_codes

ROWS = "vec_id long, embedding array<double>, label int, codes int"


def by_force(x, entries, rounds, parts=4):
    whole = np.floor(1024 * x).astype(np.int64)
    books = [b[:entries].copy() for b in np.split(whole, parts, axis=1)]

    def assign(part, book):
        distance = np.square(part[:, None] - book[None]).sum(axis=2)
        return distance.argmin(axis=1), distance.min(axis=1)

    for _ in range(rounds):
        for part, book in zip(np.split(whole, parts, axis=1), books):
            code, _ = assign(part, book)
            for c in np.unique(code):
                book[c] = part[code == c].sum(axis=0) // (code == c).sum()
    found = [assign(part, book) for part, book in zip(np.split(whole, parts, axis=1), books)]
    return books, np.stack([c for c, _ in found], axis=1), sum(e for _, e in found)


@pytest.fixture(scope="module")
def x():
    draw = np.random.default_rng(5)
    x = draw.normal(size=(30, 16))[draw.integers(0, 30, 700)] + 0.2 * draw.normal(size=(700, 16))
    x[500:600] = x[:100]  # ties
    x[690:] *= 50
    return x


@pytest.mark.parametrize("entries", [1, 70, 256])
def test_equals_plain_search(spark, x, entries):
    odd = [(900, None, 1, 0), (901, [None] * 16, 1, 0), (902, [float("nan")] * 16, 1, 0), (903, [float("inf")] * 16, 1, 0),
           (904, [1.0, 2.0], 1, 0), (905, [], 1, 0)]
    table = spark.createDataFrame([(i, v.tolist(), i % 5 or None, 0) for i, v in enumerate(x)] + odd, ROWS).repartition(3)
    found, books = vector_codes.compress_vectors(table, entries=entries)
    expected, codes, errors = by_force(x, entries, 4)
    assert all((a == b).all() for a, b in zip(books, expected))
    rows = sorted(found.collect())
    assert [(r["vec_id"], r["codes"], r["error"]) for r in rows] == [(i, c.tolist(), e) for i, (c, e) in enumerate(zip(codes, errors))]


def test_code_table(spark, x, tmp_folder):
    rows = [(i, v.tolist(), i % 5 or None, 0) for i, v in enumerate(x)]
    spark.createDataFrame(rows, ROWS).write.parquet(f"{tmp_folder}/embeddings.parquet")
    books, codes, errors = by_force(x, 256, 4)
    digest = hashlib.sha256(",".join(str(v) for b in books for row in b for v in row).encode()).hexdigest()
    found = {r["vec_id"]: r for r in jobs.vector_code_table(spark, tmp_folder).collect()}
    assert len(found) == 700 and {r["codebooks_sha256"] for r in found.values()} == {digest}
    assert all(found[i]["code"] == bytes(codes[i].tolist()).hex() for i in found)
    assert all(found[i]["label_error"] == errors[i % 5::5].sum() for i in found)


def test_odd_tables(spark):
    none, books = vector_codes.compress_vectors(spark.createDataFrame([], ROWS))
    assert none.count() == 0 and [len(b) for b in books] == [0] * 4
    repeated = spark.createDataFrame([(1, [1.0] * 5, None, 0)] * 3 + [(None, [2.0] * 5, None, 0)], ROWS)
    assert vector_codes.compress_vectors(repeated)[0].count() == 4
    with pytest.raises(ValueError, match="cannot be cut"):
        vector_codes.compress_vectors(spark.createDataFrame([(1, [1.0], None, 0)], ROWS))
