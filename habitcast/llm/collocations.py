"""The most strongly bound phrases of every language, found by growing phrases best bound first."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import prepare_workers
from habitcast.llm.hashed_words import BLANK, BREAK, HashedWords, bitmap, in_bitmap, mix
from habitcast.session import Stage

#: Spaces and tabs part words; punctuation and line ends part pieces, which no phrase crosses.
KINDS = np.zeros(256, dtype=np.uint8)
KINDS[[0x20, 0x09]] = BLANK
KINDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = BREAK
UNKNOWN = "und"
#: Phrases that a task adds up before it sends them on, and bits of the largest bitmap of open phrases.
HELD, MOST_CELLS = 1 << 20, 1 << 28
#: A phrase is the hashes of its words, eight bytes each; ``cell`` is its place in a bitmap.
COUNTS = pa.schema([("lang", pa.string()), ("phrase", pa.binary()), ("cell", pa.int64()), ("n", pa.int64()),
                    ("text", pa.string())])


def _grams(words: np.ndarray, langs: np.ndarray, size: int) -> np.ndarray:
    """A hash of the language and the ``size`` words from each position on."""
    out = langs[:len(words) - size + 1]
    for i in range(size):
        out = mix(out + words[i:len(words) - size + 1 + i])
    return out


def _count(size: int, open_phrases=None):
    """Counts of the phrases of ``size`` words that start or end with an open phrase one word shorter."""

    def add_up(held: list[tuple]) -> pa.RecordBatch:
        key, n, lang, words, text = (np.concatenate(c) for c in zip(*held))
        _, at, group = np.unique(key, return_index=True, return_inverse=True)
        total = np.bincount(group, weights=n).astype(np.int64)
        phrases = np.ascontiguousarray(words[at]).tobytes()
        wide = 8 * size
        return pa.RecordBatch.from_arrays([
            pa.array(lang[at], pa.string()), pa.array([phrases[i:i + wide] for i in range(0, len(phrases), wide)], pa.binary()),
            pa.array((key[at] >> np.uint64(1)).astype(np.int64)), pa.array(total), pa.array(text[at], pa.string())], schema=COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = open_phrases.value if open_phrases is not None else None
        held, n = [], 0
        for batch in batches:
            found = HashedWords(batch.column(0), KINDS, lower=True)
            if len(found.hashes) < size:
                continue
            names = np.array(batch.column(1).to_pylist(), dtype=object)
            langs = batch.column(2).to_numpy().view(np.uint64)[found.row]
            ok = found.run[size - 1:] == found.run[:len(found.run) - size + 1]
            if bits is not None:
                shorter = in_bitmap(bits, _grams(found.hashes, langs, size - 1) >> np.uint64(1) & np.uint64(64 * len(bits) - 1))
                ok &= shorter[1:] | shorter[:-1]
            at = np.flatnonzero(ok)
            key, first, times = np.unique(_grams(found.hashes, langs, size)[at], return_index=True, return_counts=True)
            at = at[first]
            text = np.full(len(at), None, dtype=object)
            if size == 1:
                data = found.data.tobytes()
                text[:] = [data[a:b].lower().decode("utf-8", "replace") for a, b in zip(found.starts[at], found.ends[at])]
            held.append((key, times, names[found.row[at]], found.hashes[at[:, None] + np.arange(size)], text))
            n += len(at)
            if n >= HELD:
                yield add_up(held)
                held, n = [], 0
        if n:
            yield add_up(held)

    return run


def _part(column: str, first: str | int, words: str | int) -> str:
    return f"substring({column}, 8 * ({first}) + 1, 8 * ({words}))"


def _score_cuts(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """Every phrase of two words or more with its weakest cut, if the parts of all its cuts were counted."""
    size = "octet_length(phrase) div 8"
    cuts = counts.where("octet_length(phrase) > 8").selectExpr(
        "lang", "phrase", "n as a", f"explode(sequence(1, cast({size} as int) - 1)) as k").selectExpr(
        "*", f"{_part('phrase', 0, 'k')} as head", f"{_part('phrase', 'k', f'{size} - k')} as tail")
    part = counts.select("lang", F.col("phrase").alias("part"), F.col("n").alias("times"))
    both = (cuts.join(part.select("lang", F.col("part").alias("head"), F.col("times").alias("l")), ["lang", "head"], "left")
            .join(part.select("lang", F.col("part").alias("tail"), F.col("times").alias("r")), ["lang", "tail"], "left")
            .join(totals.select("lang", "total"), "lang"))
    wide = "cast({} as decimal(19, 0))".format
    score = f"(1000 * {wide('a')} * cast(total as decimal(15, 0))) div ({wide('l')} * {wide('r')})"
    weakest = F.min(F.struct(F.expr(score).alias("score"), "k", "l", "r"))
    return (both.groupBy("lang", "phrase", "a", F.col("total").alias("n"))
            .agg(F.count_if(F.expr("l is null or r is null")).alias("open"), weakest.alias("cut"))
            .where("open = 0").select("lang", "phrase", "a", "n", "cut.*"))


def _without_contained(scored: DataFrame, counts: DataFrame) -> DataFrame:
    """Drop phrases that (nearly) always occur inside one longer phrase.

    No phrase occurs more often than its parts, so it is enough to look at phrases one word longer.
    """
    size = "octet_length(phrase) div 8"
    longer = counts.where("octet_length(phrase) > 16").selectExpr(
        "lang", f"explode(array({_part('phrase', 0, f'{size} - 1')}, {_part('phrase', 1, f'{size} - 1')})) as phrase", "n as outer")
    most = longer.groupBy("lang", "phrase").agg(F.max("outer").alias("outer"))
    return scored.join(most, ["lang", "phrase"], "left").where("outer is null or outer < a").drop("outer")


def find_collocations(docs: DataFrame, top: int = 2_000, least: int = 100, longest: int = 5,
                      first_limit: int = 4_096, growth: int = 16) -> DataFrame:
    """The ``top`` phrases of every language by how much more often they occur than their parts suggest.

    Texts are lower-cased (A-Z), split into pieces at punctuation and line ends, and those into
    words at spaces and tabs. With n words in a language, a phrase of 2 to ``longest`` words that
    occurs a times, ``least`` or more, cut into parts that occur l and r times, scores
    floor(1000 a n / (l r)); its lowest cut counts, the first of equals. Phrases that always occur
    inside one longer phrase are dropped. Returns ``(lang, rank, phrase, a, l, r, n, score)``,
    ordered by score, then a (both descending), then phrase.

    Phrases grow word by word, and only from open ones: those that occur at most ``limit`` times.
    As a phrase never occurs more often than its parts, one that starts or ends with a phrase of f
    occurrences scores 1000 n / f at most, so everything not yet grown scores 1000 n / limit or
    less. A language is settled once its ``top`` best phrases lie above that bound or all its
    phrases are open; for the others, the limit rises ``growth`` times. Tasks know open phrases by a
    bitmap of at most ``MOST_CELLS`` bits. If it is too full, more phrases are counted than needed.

    Null texts count as empty, and a null language as ``und``. Repeated rows count as often as they
    are stored. Languages without a phrase give no row.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN))
    texts = docs.select(F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("data"), lang.alias("lang"))
    texts = texts.withColumn("lang_hash", F.xxhash64("lang"))
    stage = Stage(spark, "collocations")

    def counted(texts: DataFrame, size: int, sketch=None) -> DataFrame:
        rows = texts.mapInArrow(_count(size, sketch), from_arrow_schema(COUNTS))
        return rows.groupBy("lang", "phrase", "cell").agg(F.sum("n").alias("n"), F.max("text").alias("text"))

    words = stage.put(counted(texts, 1), "words")
    totals = stage.put(words.groupBy("lang").agg(F.sum("n").alias("total"), F.max("n").alias("most")), "totals")
    frequent = stage.put(words.where(F.col("n") >= least), "frequent")
    results, limit, left = [], first_limit, totals
    while not left.isEmpty():
        rest = texts.join(left.select("lang"), "lang", "left_semi").select("data", "lang", "lang_hash")
        levels = [frequent.join(left.select("lang"), "lang", "left_semi")]
        for size in range(2, longest + 1):
            open_phrases = levels[-1].where(F.col("n") <= limit)
            n = open_phrases.count()
            if not n:
                break
            cells = min(MOST_CELLS, 1 << (32 * n).bit_length())
            sketch = spark.sparkContext.broadcast(bitmap(
                open_phrases.select(F.expr(f"cell & {cells - 1}L").alias("cell")), cells))
            levels.append(stage.put(counted(rest, size, sketch).where(F.col("n") >= least), f"phrases-{size}"))
        counts = levels[0]
        for level in levels[1:]:
            counts = counts.union(level)
        scored = stage.put(_without_contained(_score_cuts(counts, left), counts), "scored")
        certain = F.expr(f"score > 1000 * cast(total as decimal(15, 0)) div {limit + 1}")
        reached = (left.join(scored.select("lang", "score"), "lang", "left")
                   .groupBy("lang", "total", "most").agg(F.count_if(certain).alias("above")))
        reached = stage.put(reached.withColumn("settled", (F.col("above") >= top) | (F.col("most") <= limit)), "reached")
        results.append(scored.join(reached.where("settled"), "lang", "left_semi"))
        left, limit = reached.where("not settled").select("lang", "total", "most"), limit * growth
    if not results:
        return _ranked(_score_cuts(frequent, totals), words, top)
    found = results[0]
    for result in results[1:]:
        found = found.union(result)
    return _ranked(found, words, top)


def _ranked(found: DataFrame, words: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language, spelled out."""
    best = F.rank().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a")))
    found = found.withColumn("best", best).where(F.col("best") <= top)
    place = F.posexplode(F.expr("transform(sequence(0, cast(octet_length(phrase) div 8 as int) - 1), "
                                "i -> substring(phrase, 8 * i + 1, 8))")).alias("place", "word")
    spelled = (found.select("lang", "phrase", place)
               .join(words.select("lang", F.col("phrase").alias("word"), "text"), ["lang", "word"])
               .groupBy("lang", "phrase").agg(F.expr("array_join(transform(array_sort(collect_list(struct(place, text))), "
                                                     "x -> x.text), ' ')").alias("text")))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "text")
    return found.join(spelled, ["lang", "phrase"]).withColumn("rank", F.row_number().over(order)).where(
        F.col("rank") <= top).select("lang", "rank", F.col("text").alias("phrase"), "a", "l", "r", "n", "score")
