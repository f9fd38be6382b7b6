"""Training sequences without padding: documents cut into pieces of power-of-two length."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from habitcast.llm.common import arrow_batches, prepare_workers
from habitcast.llm.words import WordEncoder, library_encoder

SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("doc_tokens", pa.int64()), ("ids", pa.binary())])

#: Sequence ids are the bucket's number above this many bits for the piece's place in the table.
BUCKET_BITS = 58


def piece_lengths(tokens: int, longest: int) -> list[int]:
    """As many pieces of ``longest`` as fit, then the binary digits of the rest, large to small."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << i for i in reversed(range(rest.bit_length())) if rest >> i & 1]


def binary_pieces(docs: DataFrame, tokenizer: str, longest: int = 2048, end_id: int = 1) -> DataFrame:
    """Tokenize every document and cut it into pieces whose lengths are powers of two.

    A document's ids (special tokens off) are followed by ``end_id``. Every piece is a training
    sequence of its own: nothing is padded and no sequence crosses documents. Pieces of equal
    ``length`` form a bucket from which batches are drawn: their ``sequence_id`` lie in a range of
    their own, longer pieces after shorter ones, and :func:`write_buckets` writes a folder for each.

    ``ids`` holds little-endian unsigned 32-bit ids. Null texts count as empty and give one piece
    with ``end_id``. Repeated rows each give their own pieces. ``longest`` must be a power of two.
    """
    if longest < 1 or longest & (longest - 1):
        raise ValueError(f"longest must be a power of two, not {longest}")
    prepare_workers(docs.sparkSession)
    end = end_id.to_bytes(4, "little")

    def pieces_of(batch: pa.RecordBatch) -> Iterator[tuple]:
        encoder = WordEncoder.shared(tokenizer, library_encoder)
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            ids = encoder.encode(text.as_py() or "") + end
            total, start = len(ids) // 4, 0
            for length in piece_lengths(total, longest):
                yield doc_id, start, length, total, ids[4 * start:4 * (start + length)]
                start += length

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from arrow_batches(pieces_of(batch), SCHEMA)

    pieces = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, from_arrow_schema(SCHEMA))
    # numbered where the pieces are made: the same files give the same numbers when a task is repeated
    bucket = F.shiftleft(F.log2("length").cast("long"), BUCKET_BITS)
    return pieces.withColumn("sequence_id", bucket + F.monotonically_increasing_id()).withColumn(
        "offset", F.lit(0).cast("long"))


def write_buckets(pieces: DataFrame, path: str) -> None:
    """Write the sequences with one folder per length, so that a batch reads equal lengths only."""
    pieces.write.partitionBy("length").parquet(path)
