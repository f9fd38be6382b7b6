"""Table scans and table guards.

A *source* is either a catalog table name (``db.table`` or ``table``) or a path understood by a
Spark data source. Connection settings of a store (ZooKeeper quorum, keyspace, ...) are passed
through as reader options, so any Spark connector can stand behind a source.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from habitcast.session import join_path, path_exists

log = logging.getLogger("habitcast")


class MissingTableError(RuntimeError):
    """The job's input table does not exist."""


class EmptyTableError(RuntimeError):
    """The job's input table exists but holds no rows."""


def _is_path(source: str) -> bool:
    return "/" in source or "://" in source


@dataclass(frozen=True)
class Store:
    """Where jobs find their input tables, if not as Parquet files in one folder.

    ``tables`` maps a job's table name to a catalog table or a path; other names are looked up in
    the catalog. With a ``fmt`` of its own, every table is read through that Spark data source with
    ``options``, so connectors to other stores take part as well.
    """

    tables: Mapping[str, str] = field(default_factory=dict)
    fmt: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def source(self, name: str) -> str:
        return self.tables.get(name, name)


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` stored as ``<root>/<name>.<fmt>``."""
    return join_path(root, f"{name}.{fmt}")


def scan_table(spark: SparkSession, source: str, fmt: str = "parquet", schema: StructType | None = None,
               **options: str) -> DataFrame:
    """Full scan of a source as a DataFrame (flat rows, or cells for a cell table).

    Nothing is read here: Catalyst prunes the columns and pushes the filters of whatever is
    computed from the result down into the scan.
    """
    if not _is_path(source) and not options.get("path"):
        return spark.table(source)
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(source)


def read_input(spark: SparkSession, root: str | Store, name: str, fmt: str = "parquet") -> DataFrame:
    """Read table ``name`` from a store, or as files under folder ``root``."""
    if isinstance(root, Store):
        source = root.source(name)
        if _is_path(source) or root.fmt == "parquet":
            return scan_table(spark, source, root.fmt, **root.options)
        return spark.read.format(root.fmt).options(**root.options).load(source)
    return scan_table(spark, table_path(root, name, fmt), fmt)


def require_input(spark: SparkSession, root: str | Store, name: str) -> DataFrame:
    """Read an input table, stopping with a message when it is missing or empty."""
    source = root.source(name) if isinstance(root, Store) else table_path(root, name)
    # only the data source itself knows the names in a store outside the catalog
    if not isinstance(root, Store) or root.fmt == "parquet" or _is_path(source):
        require_table(spark, source)
    df = read_input(spark, root, name)
    require_rows(df, name)
    return df


def scan_typed(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet", **options: str) -> DataFrame:
    """Scan a table and read its leading columns by position as the given typed schema.

    A store such as a wide-row keyspace names its columns freely; the job only relies on
    their order, so the first ``len(schema)`` columns are cast and renamed.
    """
    df = scan_table(spark, source, fmt, **options)
    if len(df.columns) < len(schema.fields):
        raise ValueError(f"{source} has {len(df.columns)} columns, {len(schema.fields)} expected")
    return df.select(*[
        F.col(f"`{src}`").cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, schema.fields)
    ])


def table_exists(spark: SparkSession, source: str) -> bool:
    if _is_path(source):
        return path_exists(spark, source)
    return spark.catalog.tableExists(source)


def require_table(spark: SparkSession, source: str, on_missing: str = "raise") -> bool:
    """Check that the input table exists.

    ``on_missing="raise"`` stops the job with :class:`MissingTableError`; ``"skip"`` logs the
    message and returns False so that the caller can end the job quietly.
    """
    if table_exists(spark, source):
        return True
    message = f"Required table {source} not found; stopping."
    if on_missing == "skip":
        log.warning(message)
        return False
    raise MissingTableError(message)


def require_rows(df: DataFrame, name: str = "input", on_empty: str = "raise") -> bool:
    """Check that the input has at least one row; reads one row at most."""
    if not df.isEmpty():
        return True
    message = f"No records found in {name}; stopping."
    if on_empty == "skip":
        log.warning(message)
        return False
    raise EmptyTableError(message)


def ensure_table(spark: SparkSession, source: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Create the table empty with ``schema`` when it is absent, then return it.

    Safe to repeat: an existing table is never touched.
    """
    if _is_path(source):
        if not path_exists(spark, source):
            spark.createDataFrame([], schema).write.format(fmt).mode("errorifexists").save(source)
        return scan_table(spark, source, fmt)
    if not spark.catalog.tableExists(source):
        try:
            spark.catalog.createTable(source, schema=schema, source=fmt)
        except AnalysisException:
            if not spark.catalog.tableExists(source):
                raise
    return spark.table(source)


ENTERPRISE_SCHEMA = StructType([StructField("id", StringType()), StructField("name", StringType())])
