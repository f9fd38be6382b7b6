"""Shards that all hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from habitcast.llm.common import hash_position, number_rows
from habitcast.session import Stage


def interleave_shards(df: DataFrame, source: str, identity: list[str], shards: int, seed: int = 0) -> DataFrame:
    """Deal all rows into ``shards`` shards whose source mixture is that of the whole table.

    The rows of a source are shuffled by a seeded hash of ``identity`` and ranked; row r of n gets
    the fractional rank (r + u) / n, with one u in [0, 1) for each source from a seeded hash of it. In
    order of fractional rank every stretch holds the sources in proportion, and sources of few rows
    spread over all of it. The table is cut there into runs whose row counts differ by one at most.

    Adds ``shard`` (int, from 0) and ``slot`` (long, position in the shard, from 0). Null sources
    form a source of their own; rows equal in ``identity`` are interchangeable and each get a slot.
    An empty table gives an empty result.
    """
    total = df.count()
    if not total:
        return df.select("*", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    drawn = df.withColumn("_drawn", hash_position(F.lit(seed), *identity))
    ranked = number_rows(drawn, "_drawn", identity, "_rank", groups=[source])
    sizes = df.groupBy(F.col(source).alias("_source")).agg(F.count("*").alias("_rows"))
    placed = ranked.join(sizes, F.col(source).eqNullSafe(F.col("_source"))).withColumn(
        "_fraction", (F.col("_rank") + hash_position(F.lit(seed), F.col(source))) / F.col("_rows"))
    place = number_rows(placed, "_fraction", ["_drawn", *identity], "_place")
    shard = F.expr(f"(_place * {shards}L) div {total}L")
    first = F.expr(f"(shard * {total}L + {shards - 1}L) div {shards}L")
    return (place.withColumn("shard", shard.cast("int")).withColumn("slot", F.col("_place") - first)
            .drop("_drawn", "_rank", "_source", "_rows", "_fraction", "_place"))


def shard_documents(docs: DataFrame, shards: int = 40, seed: int = 0) -> DataFrame:
    """Shard documents by ``source``; returns ids, sizes and places, not texts.

    ``size`` is the UTF-8 length of the text (0 for null) plus 16 bytes of record overhead. The
    narrow table is written once, so texts are read once and never shuffled.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    stage = Stage(docs.sparkSession, "shards")
    narrow = stage.put(
        docs.select("doc_id", "source", (F.octet_length(text) + 16).cast("long").alias("size"),
                    F.crc32(text.cast("binary")).alias("text_crc32")), "sizes")
    return interleave_shards(narrow, "source", ["doc_id", "text_crc32", "size"], shards, seed)
