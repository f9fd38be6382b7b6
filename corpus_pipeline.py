"""Turns a table of documents into training sequences, stage by stage.

``run(spark, folder)`` applies the stages to ``<folder>/documents.parquet``. Every stage gets all
that the one before it kept, and its result is written to shared storage before the next one
starts. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.llm import jobs, language, near_duplicates, packing, passages, toxicity
from habitcast.session import Stage
from habitcast.sources.tables import read_input


#: How far from typical text (0) to chance (1) a document may be.
WORST_FIT = 0.6


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents in no language that the corpus names: null, empty, without letters, or unlike all of them.

    The model learns from the documents that name their language; if none does, all stay. Random
    letters and languages without labelled documents fit badly everywhere and go.
    """
    model = language.fit_languages(docs)
    if not model.languages:
        return docs
    found = language.language_of(spark, model)(F.col("text").cast("string"))
    kept = docs.withColumn("_language", found).where(
        (F.col("_language.lang_pred") != language.UNKNOWN) & (F.col("_language.misfit") < WORST_FIT))
    return kept.select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, by a model of the labelled ones."""
    model = toxicity.fit_severity(toxicity.labelled_texts(docs, read_input(spark, root, "labels")))
    return docs.where(~toxicity.severity_of(spark, model)("text")["toxic"])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near duplicates.

    Rows without an id stay. Of rows that repeat both id and text, one stays.
    """
    found = near_duplicates.near_duplicates(docs)
    repeated = found.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = docs.join(found.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    single = kept.join(repeated, "doc_id", "left_anti")
    return single.union(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])).select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut out every passage of 100 bytes or more that an earlier document holds too."""
    cut = passages.without_repeats(docs)
    return cut.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else cut


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token sequences of power-of-two length, with their ids."""
    return packing.binary_pieces(docs, jobs.word_tokenizer(), jobs.LONGEST_SEQUENCE)


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_each),
    ("repeated passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of folder ``root``."""
    docs = read_input(spark, root, "documents")
    stage = Stage(spark, "corpus")
    for name, function in STAGES:
        docs = stage.put(function(spark, docs, root), name.replace(" ", "-"))
    return docs
