"""Toxicity as an ordered severity, learned from labelled documents."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import arrow_batches, hash_position, prepare_workers
from habitcast.session import Stage

WORD = re.compile(r"[^\W\d_]+")
#: Letters that stand for the stem of a longer word, so that unseen forms of an insult count too.
STEM = 4
SEEN = pa.schema([("toxic", pa.int32()), ("feature", pa.string())])
HITS = pa.schema([("toxic", pa.int32()), ("features", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32()))])


def telling_counts(text: str | None, features: dict[str, int]) -> dict[int, int]:
    """How often each feature (a word, or a stem written ``stem-``) occurs in the whole text."""
    found: dict[int, int] = {}
    for word in WORD.findall((text or "").lower()):
        for name in (word, word[:STEM] + "-"):
            if (i := features.get(name)) is not None:
                found[i] = found.get(i, 0) + 1
    return found


@dataclass(frozen=True)
class SeverityModel:
    """Cumulative-link regression: P(grade > k) = sigmoid(weights . features - cuts[k]).

    One weight per feature serves all grades; only the ordered ``cuts`` tell them apart.
    """

    features: dict[str, int]
    weights: np.ndarray
    cuts: np.ndarray

    def exceedances(self, text: str | None) -> np.ndarray:
        """P(grade > 0), P(grade > 1), ... for a whole text."""
        score = sum(self.weights[i] * np.log1p(n) for i, n in telling_counts(text, self.features).items())
        return _sigmoid(score - self.cuts)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_cumulative_link(x: np.ndarray, grades: np.ndarray, times: np.ndarray, penalty: float = 1e-3,
                        steps: int = 1_500) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered cuts that maximise the penalised likelihood of ``grades`` 0..K.

    ``times`` says how many texts each row of ``x`` stands for.
    """
    weight = times / times.sum()
    top, at = int(grades.max()), np.arange(len(grades))
    params = np.concatenate([np.zeros(x.shape[1]), np.linspace(1, 2, top)])
    mean, square = np.zeros_like(params), np.zeros_like(params)
    for step in range(1, steps + 1):
        w, cuts = params[:-top], params[-top:]
        # P(grade >= own) and P(grade > own) of every row
        over = np.column_stack([np.ones(len(x)), _sigmoid((x @ w)[:, None] - cuts), np.zeros(len(x))])
        a, b = over[at, grades], over[at, grades + 1]
        own = np.maximum(a - b, 1e-12)
        cut_slope = np.zeros(top + 2)
        np.add.at(cut_slope, grades, -weight * a * (1 - a) / own)
        np.add.at(cut_slope, grades + 1, weight * b * (1 - b) / own)
        slope = np.concatenate([x.T @ (weight * (1 - a - b)) - penalty * w, cut_slope[1:-1]])
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        params = params + 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        params[-top:] = np.maximum.accumulate(params[-top:] + 1e-6 * np.arange(top))
    return params[:-top], params[-top:]


def fit_calibrated(x: np.ndarray, grades: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Weights and cuts whose probabilities agree with the labels.

    The penalty that keeps single weights from growing also holds all scores back, so that short toxic
    texts would count as harmless. The scale of the scores and the cuts are therefore fitted again without it.
    """
    weights, _ = fit_cumulative_link(x, grades, times)
    scale, cuts = fit_cumulative_link((x @ weights)[:, None], grades, times, penalty=0, steps=6_000)
    return weights * scale, cuts


def labelled_texts(docs: DataFrame, labels: DataFrame, most_rows: int = 20_000) -> DataFrame:
    """``(text, toxic)`` of about ``most_rows`` labelled documents, drawn by a hash of their id.

    ``labels`` has ``doc_id`` and ``toxic``. The drawn labels are few enough to be broadcast, so no
    text is shuffled.
    """
    known = labels.select("doc_id", "toxic").dropna()
    drawn = known.where(hash_position(F.col("doc_id")) < min(1.0, most_rows / max(1, known.count())))
    return docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").select("text", "toxic")


def fit_severity(labelled: DataFrame, most_rows: int = 20_000, most_features: int = 500, least_documents: int = 5,
                 grade_from: tuple[int, ...] = (3, 6)) -> SeverityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1) of about ``most_rows`` rows, drawn by a hash of the text.

    Features are the ``most_features`` words and stems that set toxic documents apart most surely
    (by the z-score of their document shares; at least 4). Labels that only say yes or no are
    spread over grades by how often the features occur: harmless is 0, toxic is 1, and one more
    from each count in ``grade_from`` on. Rows with a null text or label teach nothing; without
    both kinds of rows, or without any telling feature, the model finds every text harmless. A text
    without telling features is never toxic, however many of the labelled ones are. Grades above 1 thus
    tell how many telling features a text has; no label says how severe it is.
    """
    prepare_workers(labelled.sparkSession)
    labelled = labelled.select(F.col("toxic").cast("int"), F.col("text").cast("string")).dropna()
    stage = Stage(labelled.sparkSession, "toxicity")
    labelled = stage.put(labelled, "labelled")
    sample = labelled.where(hash_position(F.col("text")) < min(1.0, most_rows / max(1, labelled.count())))
    sizes = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if set(sizes) != {0, 1}:
        stage.close()
        return SeverityModel({}, np.zeros(0), np.full(1 + len(grade_from), np.inf))

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from arrow_batches(
                ((toxic, name) for toxic, text in zip(batch.column(0).to_pylist(), batch.column(1))
                 for name in {x for w in WORD.findall(text.as_py().lower()) for x in (w, w[:STEM] + "-")}), SEEN)

    p, q = F.col("bad") / sizes[1], F.col("good") / sizes[0]
    both = (F.col("bad") + F.col("good")) / (sizes[0] + sizes[1])
    z = (p - q) / F.sqrt(both * (1 - both) * (1 / sizes[0] + 1 / sizes[1]) + 1e-12)
    chosen = (sample.mapInArrow(seen, from_arrow_schema(SEEN)).groupBy("feature")
              .agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good"))
              .where(F.col("bad") >= least_documents).withColumn("z", z).where("z >= 4")
              .orderBy(F.desc("z"), "feature").limit(most_features).collect())
    features = {r["feature"]: i for i, r in enumerate(chosen)}
    if not features:
        stage.close()
        return SeverityModel({}, np.zeros(0), np.full(1 + len(grade_from), np.inf))

    def hits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [telling_counts(text.as_py(), features) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([list(f) for f in found], HITS.field(1).type),
                 pa.array([list(f.values()) for f in found], HITS.field(2).type)], schema=HITS)

    rows = sample.mapInArrow(hits, from_arrow_schema(HITS)).collect()  # bounded by most_rows
    stage.close()
    # most texts have no telling feature at all: only different rows are spread out over all features
    alike = Counter((row["toxic"], tuple(sorted(zip(row["features"], row["counts"])))) for row in rows)
    x, grades = np.zeros((len(alike), len(features))), np.zeros(len(alike), dtype=int)
    for i, (toxic, found) in enumerate(sorted(alike)):
        for feature, n in found:
            x[i, feature] = np.log1p(n)
        grades[i] = toxic and 1 + sum(sum(n for _, n in found) >= least for least in grade_from)
    weights, cuts = fit_calibrated(x, grades, np.array([alike[key] for key in sorted(alike)]))
    return SeverityModel(features, weights, np.maximum(cuts, 0.01))


def severity_of(spark: SparkSession, model: SeverityModel) -> Callable[[Column], Column]:
    """A column function: text to ``(severity double, grade int, toxic boolean)``."""
    prepare_workers(spark)
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pd.Series) -> pd.DataFrame:
        over = np.array([shared.value.exceedances(t) for t in texts]).reshape(len(texts), -1)
        return pd.DataFrame({"severity": over.sum(axis=1), "grade": (over >= 0.5).sum(axis=1), "toxic": over[:, 0] >= 0.5})

    return F.pandas_udf(score, "severity double, grade int, toxic boolean")


def score_toxicity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Expected severity of every whole text: ``(doc_id, severity, grade, toxic)``.

    ``severity`` is the expected grade (0 to the top grade), ``grade`` the highest grade reached
    with probability 1/2, and ``toxic`` tells whether that is above 0. Null and empty texts have no
    features and so get the severity of a text without any telling word. Labels only say whether a
    text is toxic; grades above 1 come from how many telling features it holds, not from labels.
    """
    found = severity_of(docs.sparkSession, model)(F.col("text").cast("string"))
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
