"""Table probe: make sure a table exists, count it and show its first row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.sources.tables import ENTERPRISE_SCHEMA, ensure_table, scan_typed, table_path


def probe_table(spark: SparkSession, source: str, schema=ENTERPRISE_SCHEMA) -> DataFrame:
    """One row: the row count and the row with the smallest first column (byte order).

    The table is created empty with ``schema`` when absent, and read by position as that
    schema. Count and first row come from one aggregation (``min_by``), so an empty table still
    gives exactly one row, with nulls.
    """
    ensure_table(spark, source, schema)
    df = scan_typed(spark, source, schema)
    key = schema.fields[0].name
    first = F.min_by(F.struct(*[F.col(f.name) for f in schema.fields]), F.col(key))
    row = df.agg(F.count("*").alias("n_rows"), first.alias("_first"))
    return row.select("n_rows", *[F.col(f"_first.{f.name}").alias(f.name) for f in schema.fields])


def probe_enterprises(spark: SparkSession, root: str) -> DataFrame:
    """Probe the tenant directory ``enterprises`` kept under ``root``."""
    return probe_table(spark, table_path(root, "enterprises"))


# Reference SQL (DuckDB): count and the row with the smallest id.
PROBE_ENTERPRISES_SQL = (
    "SELECT count(*) AS n_rows, arg_min(id, id) AS id, arg_min(name, id) AS name FROM enterprises")
