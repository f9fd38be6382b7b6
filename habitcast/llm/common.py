"""Building blocks shared by the corpus operators: row numbering, connected components, words."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitcast.session import Stage, ship_library

#: Rows that go to a Python worker at a time; texts can be long, and a worker holds whole batches.
BATCH_ROWS = 1_000


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable in Python workers, and keep the batches they get small."""
    ship_library(spark)
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= BATCH_ROWS:
        spark.conf.set(key, str(BATCH_ROWS))


def hash_position(*parts: Column) -> Column:
    """A repeatable pseudo-random position in [0, 1) drawn from the hash of ``parts``."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 11).cast("double") * F.lit(2.0**-53)


def number_rows(df: DataFrame, position: str, ties: Sequence[str], out: str, groups: Sequence[str] = (),
                rows_per_bucket: int = 20_000) -> DataFrame:
    """Number the rows 0, 1, 2, ... in order of ``position``, within each combination of ``groups``.

    ``position`` lies in [0, 1) and is spread evenly, so cutting it into equal ranges gives
    buckets of about ``rows_per_bucket`` rows however large a group is. Rows are numbered within
    their bucket, and a table with one row per bucket tells how many rows come before it.
    """
    groups = list(groups)
    buckets = max(1, math.ceil(df.count() / rows_per_bucket))
    cut = df.withColumn("_bucket", F.least(F.floor(F.col(position) * buckets), F.lit(buckets - 1)))
    earlier = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        cut.groupBy(*groups, "_bucket").agg(F.count("*").alias("_size"))
        .select(*[F.col(g).alias(f"_group_{i}") for i, g in enumerate(groups)], F.col("_bucket").alias("_at"),
                F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    )
    same = F.col("_bucket") == F.col("_at")
    for i, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_group_{i}"))
    inside = Window.partitionBy(*groups, "_bucket").orderBy(position, *ties)
    return (
        cut.withColumn("_inside", F.row_number().over(inside) - 1)
        .join(before, same)
        .withColumn(out, F.col("_before") + F.col("_inside"))
        .drop("_bucket", "_inside", "_before", "_at", *[f"_group_{i}" for i in range(len(groups))])
    )


def connected_components(links: DataFrame, stage: Stage, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest id reachable from every id in ``links``: rows ``(node long, component long)``.

    Alternates two contractions until nothing changes: every node hangs its larger neighbours on
    its smallest neighbour, then its smaller ones. Both are grouped minima with partial sums, the
    links stay in tables on shared storage, and only a count and a checksum reach the driver.
    """
    edges = stage.put(
        links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), "links")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        large = stage.put(large, "large")
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        hung = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = hung.union(least.select("u", F.col("m").alias("v"))).where("u <> v").distinct()
        done, edges = edges, stage.put(small, "small")
        stage.drop(done)
        stage.drop(large)
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())


def arrow_batches(rows: Iterable[tuple], schema: pa.Schema, most_bytes: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, each closed once its texts and binaries reach ``most_bytes``."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += 64 + sum(len(x) for x in row if isinstance(x, (str, bytes)))
        if size >= most_bytes:
            yield _record_batch(held, schema)
            held, size = [], 0
    if held:
        yield _record_batch(held, schema)


def _record_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)
