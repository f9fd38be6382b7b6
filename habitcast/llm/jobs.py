"""The corpus operators applied to the ``documents`` and ``embeddings`` tables of a folder.

Every job is a function ``job(spark, root)`` that reads whole tables and returns whole results.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.llm import (
    bpe, collocations, language, licenses, near_duplicates, packing, passages, repeated_windows, sharding, toxicity,
    vector_codes, vector_search)
from habitcast.session import Stage
from habitcast.sources.tables import read_input

LONGEST_SEQUENCE = 2048


def word_tokenizer() -> str:
    """The tokenizer file for lower-cased words, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, from a model fitted on three quarters of them."""
    docs = read_input(spark, root, "documents")
    out = language.held_out(F.col("doc_id"))
    model = language.fit_languages(docs.where(~out))
    ids = language.predict_languages(docs, model)
    return ids.select("doc_id", language.held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def document_encodings(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    coded = bpe.encode_decode(read_input(spark, root, "documents"), word_tokenizer())
    return coded.select("doc_id", F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Expected severity of every document, by a model of the labelled ones."""
    docs = read_input(spark, root, "documents")
    model = toxicity.fit_severity(toxicity.labelled_texts(docs, read_input(spark, root, "labels")))
    return toxicity.score_toxicity(docs, model)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others."""
    return vector_search.exact_top_k(read_input(spark, root, "embeddings"), "vec_id % 50 = 0")


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Forty shards with equal row counts and the mixture of sources of the whole table."""
    placed = sharding.shard_documents(read_input(spark, root, "documents"), shards=40)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every piece of every document, with the sequence it forms."""
    pieces = packing.binary_pieces(read_input(spark, root, "documents"), word_tokenizer(), LONGEST_SEQUENCE)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that also start earlier."""
    kept = passages.remove_repeats(read_input(spark, root, "documents"), length=100)
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, span: n + span[1] - span[0])
    return kept.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by 85 percent or more."""
    return near_duplicates.near_duplicates(read_input(spark, root, "documents"), words=3, percent=85)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """License notices in every document, with their places."""
    return licenses.scan_licenses(read_input(spark, root, "documents"), licenses.notice_table(spark))


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 most strongly bound phrases of every language."""
    return collocations.find_collocations(read_input(spark, root, "documents"))


def unrepeated_words(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without windows of 35 words that also start elsewhere."""
    kept = repeated_windows.remove_repeated_windows(read_input(spark, root, "documents"), width=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def vector_code_table(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding as a code of four bytes, with its error and the error of all rows of its label."""
    coded, books = vector_codes.compress_vectors(read_input(spark, root, "embeddings"))
    stage = Stage(spark, "vector-codes")
    coded = stage.put(coded, "codes")
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digits = F.array_join(F.transform("codes", lambda c: F.lower(F.lpad(F.hex(c), 2, "0"))), "")
    digest = hashlib.sha256(vector_codes.codebook_text(books).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", digits.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
