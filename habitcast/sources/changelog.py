"""Keyed result tables maintained by batches of changes.

A change log is a Parquet folder with one sub-folder per batch, ``batch_id=<n>``. Writing a
batch replaces only that batch's folder, so writing the same batch again (a micro-batch replayed
after a restart, a rerun of a load) changes nothing. Reading resolves each key to its newest
row, by a version column or by batch order. A write costs the size of the batch, never the size
of the table.

Every hundred batches, the resolved rows are written as a base snapshot under ``_base/`` (a folder
Spark's file listing skips); later reads start from the newest base and only the batches after
it, selected by partition pruning, so reads stop growing with the number of batches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from habitcast.session import join_path, path_exists

BATCH_COL = "batch_id"
COMPACT_EVERY = 100  # batches between snapshots

#: How logged rows (with their ``batch_id``) add up to the table's rows (without it).
Rule = Callable[[DataFrame], DataFrame]


def newest(keys: Sequence[str], order: Sequence[str] = (BATCH_COL,)) -> Rule:
    """Of each key's rows, the one with the greatest ``order``.

    Rows of one key are ranked within the key's window; a key's rows are its changes only (one per
    batch that touched it), so windows stay small however large the table is.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.desc(c) for c in order])
    return lambda log: log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", BATCH_COL)


def total(keys: Sequence[str], column: str) -> Rule:
    """For each key, the sum of ``column`` over all batches."""
    return lambda log: log.groupBy(*keys).agg(F.sum(column).alias(column))


class ChangeLog:
    """A log whose ``rule`` says what its rows come to. With a rule, it takes snapshots as it grows."""

    def __init__(self, spark: SparkSession, path: str, rule: Rule | None = None):
        self.spark = spark
        self.path = path
        self.rule = rule

    def write_batch(self, df: DataFrame, batch_id: int, partition_by: Sequence[str] = ()) -> None:
        df.write.mode("overwrite").partitionBy(*partition_by).parquet(join_path(self.path, f"{BATCH_COL}={int(batch_id)}"))
        if self.rule and self.batches_since_base() >= COMPACT_EVERY:
            self._snapshot(self.rule)

    def rows(self, schema: str) -> DataFrame:
        """The table's rows by the log's rule; none, with the given schema, while nothing was written."""
        log = self.read_all()
        return self.spark.createDataFrame([], schema) if log is None else self.rule(log)

    def exists(self) -> bool:
        return path_exists(self.spark, self.path)

    def has_batch(self, batch_id: int) -> bool:
        """Whether a batch was written to its end."""
        return path_exists(self.spark, join_path(self.path, f"{BATCH_COL}={int(batch_id)}/_SUCCESS"))

    def _base_id(self) -> int | None:
        base = join_path(self.path, "_base")
        if not path_exists(self.spark, base):
            return None
        # a snapshot counts once Spark has marked it finished; compacting again replaces the others
        ids = sorted((int(p.rsplit("=", 1)[1]) for p in _list_dirs(self.spark, base) if "base_id=" in p), reverse=True)
        return next((i for i in ids if path_exists(self.spark, join_path(base, f"base_id={i}/_SUCCESS"))), None)

    def read_all(self) -> DataFrame | None:
        """Every current row with its ``batch_id``; None while nothing was written.

        With a base snapshot, that is the base (tagged with its batch id) and the batches after it.
        """
        if not self.exists():
            return None
        base_id = self._base_id()
        batches = self.spark.read.option("basePath", self.path).parquet(self.path)
        if base_id is None:
            return batches
        base = self.spark.read.parquet(join_path(self.path, f"_base/base_id={base_id}")).withColumn(
            BATCH_COL, F.lit(base_id))
        return base.unionByName(batches.where(F.col(BATCH_COL) > base_id))

    def last_batch_id(self) -> int | None:
        """The greatest batch id written, from the folder listing (no data is read)."""
        if not self.exists():
            return None
        ids = [int(p.rsplit("=", 1)[1]) for p in _list_dirs(self.spark, self.path) if p.startswith(f"{BATCH_COL}=")]
        return max(ids) if ids else None

    def next_batch_id(self) -> int:
        last = self.last_batch_id()
        return 0 if last is None else last + 1

    def batches_since_base(self) -> int:
        last = self.last_batch_id()
        if last is None:
            return 0
        base = self._base_id()
        return last + 1 if base is None else last - base

    def latest(self, keys: Sequence[str], order: Sequence[str] = (BATCH_COL,)) -> DataFrame | None:
        """One row per key: the row with the greatest ``order`` (batch order by default)."""
        log = self.read_all()
        return None if log is None else newest(keys, order)(log)

    def compact(self, keys: Sequence[str], order: Sequence[str] = (BATCH_COL,)) -> None:
        """Write the resolved rows as the base snapshot of the newest batch (safe to repeat)."""
        self._snapshot(newest(keys, order))

    def _snapshot(self, rule: Rule) -> None:
        last = self.last_batch_id()
        if last is None or last == self._base_id():
            return
        rule(self.read_all()).write.mode("overwrite").parquet(join_path(self.path, f"_base/base_id={int(last)}"))


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(st.getPath().getName()) for st in fs.listStatus(hadoop_path) if st.isDirectory()]
