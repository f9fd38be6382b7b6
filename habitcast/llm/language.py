"""Language identification: multinomial naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import hash_position, prepare_workers
from habitcast.llm.words import WordEncoder

UNKNOWN = "und"
#: N-grams that a text needs before a bad fit says anything.
LEAST_GRAMS = 30
#: Hash space of the n-grams, orders of the n-grams, and characters handled at a time.
BITS, ORDERS, STRETCH = 15, (1, 2, 3), 1 << 18
COUNTS = pa.schema([("lang", pa.string()), ("gram", pa.int32()), ("n", pa.int64())])

_LETTERS: list[np.ndarray] = []


def _letters() -> np.ndarray:
    """Every code point's own number where it is a letter, else 0 (made once per process)."""
    if not _LETTERS:
        _LETTERS.append(np.array([i if chr(i).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32))
    return _LETTERS[0]


def gram_buckets(text: str) -> Iterator[np.ndarray]:
    """Hashed 1-, 2- and 3-grams of the whole text, a stretch at a time.

    Runs of other characters count as one blank, so digits and punctuation don't matter. A text
    without letters yields nothing.
    """
    carried = np.zeros(1, dtype=np.uint64)
    for at in range(0, len(text), STRETCH):
        points = np.frombuffer(text[at:at + STRETCH].lower().encode("utf-32-le", "replace"), dtype="<u4")
        points = np.concatenate([carried, _letters()[points]])
        points = points[np.concatenate([[True], (points[1:] != 0) | (points[:-1] != 0)])].astype(np.uint64)
        if not points.any():
            continue
        key = np.zeros(len(points), dtype=np.uint64)
        for order in ORDERS:
            if len(points) < order:
                break
            key = key[:len(points) - order + 1] * np.uint64(0x9E3779B97F4A7C15) + points[order - 1:] + np.uint64(order)
            mixed = (key ^ (key >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
            yield (mixed >> np.uint64(64 - BITS)).astype(np.int32)
        carried = points[-2:]


@dataclass(frozen=True)
class LanguageModel:
    """Log-probabilities of every n-gram bucket in every language: ``weights[bucket, language]``."""

    languages: tuple[str, ...]
    weights: np.ndarray

    @cached_property
    def typical(self) -> np.ndarray:
        """The mean log-probability of the n-grams of each language in texts like those learned from."""
        return (np.exp(self.weights, dtype=np.float64) * self.weights).sum(axis=0)

    def predict(self, text: str | None, evidence: float = 100.0) -> tuple[str, float]:
        """The likeliest language and its probability."""
        return self.assess(text, evidence)[:2]

    def assess(self, text: str | None, evidence: float = 100.0) -> tuple[str, float, float]:
        """The likeliest language, its probability among the learned ones, and how badly the text fits it.

        N-grams overlap and so repeat each other's evidence. All count, but together they weigh no
        more than ``evidence`` independent ones, which keeps the probability of long texts honest.

        The misfit is about 0 for texts like those learned from, and about 1 where n-grams are no
        likelier than by chance, as in random letters or a language that was not learned. Texts of
        fewer than ``LEAST_GRAMS`` n-grams are too short to tell and count as fitting.
        """
        total, n = np.zeros(len(self.languages)), 0
        for buckets in gram_buckets(text or ""):
            total += self.weights[buckets].sum(axis=0, dtype=np.float64)
            n += len(buckets)
        if not n or not self.languages:
            return UNKNOWN, 0.0, 0.0
        mean = total / n
        total *= min(1.0, evidence / n)
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        chance = -BITS * np.log(2)
        misfit = (self.typical[best] - mean[best]) / max(1e-9, self.typical[best] - chance) if n >= LEAST_GRAMS else 0.0
        return self.languages[best], float(odds[best] / odds.sum()), float(misfit)


def fit_languages(labelled: DataFrame, rows_per_language: int = 5_000, smoothing: float = 0.5) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of about ``rows_per_language`` rows of each language at most.

    The rows are drawn by a hash of the text, so the same table gives the same model. Whole texts
    are counted. Rows with a null text or language teach nothing; from a table without any labelled
    row comes a model that knows no language.
    """
    prepare_workers(labelled.sparkSession)
    labelled = labelled.select(F.col("lang").cast("string"), F.col("text").cast("string")).dropna()
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1 << BITS, 0), dtype=np.float32))
    share = F.lit(0.0)
    for lang, n in sizes.items():
        share = F.when(F.col("lang") == lang, min(1.0, rows_per_language / n)).otherwise(share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                into = totals.setdefault(lang, np.zeros(1 << BITS, dtype=np.int64))
                for buckets in gram_buckets(text.as_py()):
                    into += np.bincount(buckets, minlength=1 << BITS)
        for lang, into in totals.items():
            grams = np.flatnonzero(into)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(grams)), pa.array(grams.astype(np.int32)), pa.array(into[grams])], schema=COUNTS)

    counts = (labelled.where(hash_position(F.col("text")) < share)
              .mapInArrow(count, from_arrow_schema(COUNTS)).groupBy("lang", "gram").agg(F.sum("n").alias("n"))
              .toPandas())  # one row per language and bucket at most
    languages = tuple(sorted(counts["lang"].unique()))
    matrix = np.full((1 << BITS, len(languages)), smoothing)
    matrix[counts["gram"], counts["lang"].map({x: i for i, x in enumerate(languages)})] += counts["n"]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def language_of(spark: SparkSession, model: LanguageModel) -> Callable[[Column], Column]:
    """A column function: text to ``(lang_pred string, score double, misfit double)``, see :meth:`LanguageModel.assess`.

    The model is broadcast; its size depends on the number of languages, not of documents.
    """
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def predict(texts: pd.Series) -> pd.DataFrame:
        WordEncoder.forget()
        return pd.DataFrame([shared.value.assess(t) for t in texts], columns=["lang_pred", "score", "misfit"])

    return F.pandas_udf(predict, "lang_pred string, score double, misfit double")


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The language of every whole text: ``(doc_id, lang_pred, score)`` with a score from 0 to 1.

    Texts that are null, empty or without letters are ``und`` with score 0, as is every text where
    the model knows no language.
    """
    found = language_of(docs.sparkSession, model)(F.col("text").cast("string"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.lang_pred", "found.score")


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that a model is not fitted on, drawn by their id."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 4 == 2
