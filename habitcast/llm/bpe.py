"""Byte-pair encoding with word ends, and back, with the merge order kept in a segment tree."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import arrow_batches, prepare_workers
from habitcast.llm.words import WordEncoder, byte_characters

SCHEMA = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])


class MergeTree:
    """Merges adjacent symbols, always the leftmost pair of lowest rank.

    The leaves of a segment tree hold ``rank * width + position`` of each adjacent pair, so the root
    names the next merge. A merge changes three leaves and the nodes above them, which makes a word
    of n symbols cost O(n log n) however long it is.
    """

    def __init__(self, merges: dict[tuple[int, int], tuple[int, int]]):
        self._merges = merges

    def merge(self, symbols: list[int]) -> list[int]:
        n = len(symbols)
        if n < 2:
            return symbols
        merges, none = self._merges, 1 << 62
        width = 1 << (n - 1).bit_length()
        tree = [none] * (2 * width)
        for i in range(n - 1):
            if pair := merges.get((symbols[i], symbols[i + 1])):
                tree[width + i] = pair[0] * width + i
        for k in range(width - 1, 0, -1):
            left, right = tree[2 * k], tree[2 * k + 1]
            tree[k] = left if left < right else right
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        while (found := tree[1]) != none:
            i = found & (width - 1)
            gone = after[i]
            symbols[i] = merges[symbols[i], symbols[gone]][1]
            symbols[gone] = -1
            end = after[i] = after[gone]
            if end < n:
                before[end] = i
            changes = [(gone, none), (i, self._key(symbols[i], symbols[end], width, i) if end < n else none)]
            if (start := before[i]) >= 0:
                changes.append((start, self._key(symbols[start], symbols[i], width, start)))
            for leaf, key in changes:
                k = width + leaf
                if tree[k] == key:
                    continue
                tree[k] = key
                while k > 1:
                    other = tree[k ^ 1]
                    k >>= 1
                    least = key if key < other else other
                    if tree[k] == least:
                        break
                    tree[k] = key = least
        return [s for s in symbols if s >= 0]

    def _key(self, left: int, right: int, width: int, position: int) -> int:
        pair = self._merges.get((left, right))
        return pair[0] * width + position if pair else 1 << 62


def tree_encoder(path: str) -> Callable[[list[str]], Iterable[bytes]]:
    """Encode words with the vocabulary, merges and split pattern of the tokenizer file ``path``."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
    ranks = {}
    for rank, pair in enumerate(spec["model"]["merges"]):
        left, right = pair if isinstance(pair, list) else pair.split(" ")
        ranks[vocab[left], vocab[right]] = (rank, vocab[left + right])
    tree = MergeTree(ranks)
    split = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
    inner = [vocab[c] for c in byte_characters()]
    last = [vocab[c + end] for c in byte_characters()]
    known: dict[str, bytes] = {}

    def part_ids(part: str) -> bytes:
        symbols = list(part.encode())
        ids = tree.merge([*(inner[b] for b in symbols[:-1]), last[symbols[-1]]])
        return np.array(ids, dtype="<u4").tobytes()

    def encode(words: list[str]) -> Iterator[bytes]:
        if len(known) > 300_000:
            known.clear()
        for word in words:
            if not word.isascii():
                word = unicodedata.normalize("NFC", word)
            # one character at a time where the lower case of a sigma would depend on its neighbours
            word = "".join(map(str.lower, word)) if "Σ" in word else word.lower()
            ids = b""
            for part in split.findall(word):
                if part not in known:
                    if len(part) > 100:
                        ids += part_ids(part)
                        continue
                    known[part] = part_ids(part)
                ids += known[part]
            yield ids

    return encode


def token_table(path: str) -> list[str]:
    """The text of every id, added tokens included."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    texts = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
    return [texts.get(i, "") for i in range(max(texts) + 1)]


def decode(ids: bytes, tokens: list[str]) -> str:
    """The tokens of ``ids`` joined by blanks, as these vocabularies without a decoder are read back."""
    return " ".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Encode every whole text and decode its ids: ``(doc_id, ids binary, decoded string)``.

    ``tokenizer`` is a tokenizer file for lower-cased text with word ends; it must be readable on
    every executor. ``ids`` holds little-endian unsigned 32-bit ids. Special tokens written in a
    text are read as such, and none are added. Null and empty texts give no ids and an empty text.
    Texts go straight from the scan through Python tasks; nothing is shuffled.
    """
    prepare_workers(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = WordEncoder.shared(tokenizer, tree_encoder), token_table(tokenizer)

        def rows(batch: pa.RecordBatch) -> Iterator[tuple]:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "")
                yield doc_id, ids, decode(ids, tokens)

        for batch in batches:
            yield from arrow_batches(rows(batch), SCHEMA)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, from_arrow_schema(SCHEMA))
