"""Result sinks.

A *sink* is a path, or a table name. A name the session catalog knows is written through the
catalog; any other name is a Parquet table in the folder ``<spark.sql.warehouse.dir>/<name>``,
which needs no metastore and survives across applications. Appending aligns the rows to an
existing table's columns by name (a column the rows lack is written as null), so jobs that share
a result table can evolve independently.

Overwriting a folder writes a complete new version next to the old one and then switches to it
(see :mod:`habitcast.sources.snapshots`), so a stopped write leaves the old rows readable; read such
tables with :func:`read_sink`. Catalog tables are overwritten as their own format does it.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.session import path_exists
from habitcast.sources.snapshots import current_folder, next_folder
from habitcast.sources.tables import _is_path

log = logging.getLogger("habitcast")


def _aligned(df: DataFrame, target: DataFrame) -> DataFrame:
    missing = [c for c in df.columns if c not in target.columns]
    if missing:
        raise ValueError(f"columns {missing} are not in the target table")
    return df.select(*[
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in target.schema.fields
    ])


def sink_location(spark: SparkSession, sink: str) -> str | None:
    """The folder of a sink that is not a catalog table; None for catalog tables."""
    if _is_path(sink):
        return sink
    if spark.catalog.tableExists(sink):
        return None
    warehouse = spark.conf.get("spark.sql.warehouse.dir")
    return warehouse.rstrip("/") + "/" + sink


@dataclass(frozen=True)
class Target:
    """A sink with a format and options of its own, such as another store's connector."""

    name: str
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


#: Formats that Spark writes as files into a folder; others go to their connector as they are.
FILE_FORMATS = {"parquet", "orc", "avro", "json", "csv"}


def write_table(df: DataFrame, sink: str | Target, mode: str = "append", fmt: str = "parquet", **options: str) -> None:
    """Write rows to a sink (``append`` or ``overwrite``)."""
    spark = df.sparkSession
    if isinstance(sink, Target):
        sink, fmt, options = sink.name, sink.fmt, {**sink.options, **options}
    if fmt not in FILE_FORMATS:
        df.write.format(fmt).options(**options).mode(mode).save(sink)
        return
    location = sink_location(spark, sink)
    if location is None:
        if mode == "append":
            df = _aligned(df, spark.table(sink))
            df.write.mode("append").insertInto(sink)
        else:
            df.write.format(fmt).options(**options).mode(mode).saveAsTable(sink)
        return
    if mode == "overwrite":
        df.write.format(fmt).options(**options).save(next_folder(spark, location))
        return
    location = current_folder(spark, location)
    if mode == "append" and path_exists(spark, location):
        try:
            df = _aligned(df, spark.read.format(fmt).options(**options).load(location))
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":  # a folder without files yet
                raise
    df.write.format(fmt).options(**options).mode(mode).save(location)


def report(job: str, **metrics: object) -> None:
    """Report a job's metrics (training error, row counts) on the job log."""
    text = ", ".join(f"{k}={v}" for k, v in metrics.items())
    log.warning("%s: %s", job, text)


def read_sink(spark: SparkSession, sink: str | Target, fmt: str = "parquet", **options: str) -> DataFrame:
    """The current rows of a sink."""
    if isinstance(sink, Target):
        sink, fmt, options = sink.name, sink.fmt, {**sink.options, **options}
    if fmt not in FILE_FORMATS:
        return spark.read.format(fmt).options(**options).load(sink)
    location = sink_location(spark, sink)
    return spark.table(sink) if location is None else spark.read.format(fmt).options(**options).load(
        current_folder(spark, location))
