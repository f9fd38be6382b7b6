"""Wide-column cell tables.

A *cell frame* holds one row per stored cell: ``(row_key, family, qualifier, version, value)``
with ``value`` the cell's bytes and ``version`` its write time. The highest version of a cell is
its current value. These functions turn cells into flat rows and flat rows into cells.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

CELL_KEY = ("row_key", "family", "qualifier")


#: One well-formed UTF-8 character, with each byte read as a Latin-1 character.
UTF8_CHARACTER = (
    r"[\x00-\x7F]|[\xC2-\xDF][\x80-\xBF]|\xE0[\xA0-\xBF][\x80-\xBF]|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]|\xF0[\x90-\xBF][\x80-\xBF]{2}|[\xF1-\xF3][\x80-\xBF]{3}|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)


def decode_utf8(value: Column) -> Column:
    """Bytes to text; every byte that is no part of a well-formed character becomes U+FFFD."""
    broken = F.decode(value, "ISO-8859-1")
    mended = F.regexp_replace(broken, rf"(?s)\G((?:{UTF8_CHARACTER})*+)(.)", "$1\u00ef\u00bf\u00bd")
    return F.when(F.is_valid_utf8(value.cast("string")), value.cast("string")).otherwise(
        F.encode(mended, "ISO-8859-1").cast("string"))


def latest_cells(cells: DataFrame) -> DataFrame:
    """Keep only the current (highest) version of every cell, bytes unchanged.

    One aggregation keyed by the cell; ``max_by`` is computed partially before the shuffle, so
    a cell with many stale versions costs one row in the exchange.
    """
    return (
        cells.groupBy(*CELL_KEY)
        .agg(F.max_by("value", "version").alias("value"), F.max("version").alias("version"))
        .select(*CELL_KEY, "version", "value")
    )


def cells_to_rows(cells: DataFrame, qualifiers: Sequence[str], family: str = "info",
                  decode: bool = True, with_version: str | None = None) -> DataFrame:
    """Pivot the cells of one family into flat rows ``(row_key, *qualifiers)``.

    Each field is the value of the highest version of its qualifier, decoded as UTF-8 text; a
    row without that cell gets null. Every row with a cell in the family is returned, even if it
    has none of the fields. The family filter reaches the scan. ``with_version`` adds a column
    holding the highest version among the row's cells of the family.
    """
    picked = cells.filter(F.col("family") == family)
    aggs = []
    for q in qualifiers:
        value = F.max_by("value", F.when(F.col("qualifier") == q, F.col("version")))
        aggs.append((decode_utf8(value) if decode else value).alias(q))
    if with_version:
        aggs.append(F.max("version").alias(with_version))
    return picked.groupBy("row_key").agg(*aggs)


def double_bytes(value: Column) -> Column:
    """A double as the 8 bytes of its 64-bit IEEE 754 form, most significant first."""
    def encode(values: pd.Series) -> pd.Series:
        data = values.to_numpy(dtype=">f8").tobytes()
        return pd.Series([None if missing else data[8 * i:8 * i + 8] for i, missing in enumerate(values.isna())])

    return F.pandas_udf(encode, "binary")(value)


def rows_to_cells(rows: DataFrame, fields: Sequence[str], family: str = "info", version: int | Column = 1,
                  key: str = "row_key") -> DataFrame:
    """Unpivot flat rows into cells, one per non-null field.

    The value is the field's text as UTF-8 bytes (empty text gives empty bytes); a null field
    gives no cell. Binary fields are written as they are, others as their string form.
    """
    version_col = version if isinstance(version, Column) else F.lit(version)
    stacked = rows.select(
        F.col(key).alias("row_key"),
        F.explode(F.array(*[
            F.struct(F.lit(f).alias("qualifier"), (F.col(f) if rows.schema[f].dataType == BinaryType()
                                                   else F.col(f).cast("string").cast("binary")).alias("value"))
            for f in fields
        ])).alias("cell"),
        version_col.cast("long").alias("version"),
    )
    return stacked.filter(F.col("cell.value").isNotNull()).select(
        "row_key",
        F.lit(family).alias("family"),
        F.col("cell.qualifier").alias("qualifier"),
        "version",
        F.col("cell.value").alias("value"),
    )


def cell_version_audit(cells: DataFrame) -> DataFrame:
    """Per (family, qualifier): cells, overwritten versions, rows lacking it, invalid current text.

    ``n_rows_missing`` compares with the number of distinct row keys of the whole table, a
    scalar subquery that Spark evaluates once and inlines as a constant.
    """
    per_cell = cells.groupBy(*CELL_KEY).agg(
        F.count("*").alias("n_versions"),
        F.max_by("value", "version").alias("value"),
    )
    n_row_keys = cells.agg(F.count_distinct("row_key")).scalar()
    return per_cell.groupBy("family", "qualifier").agg(
        F.count("*").alias("n_cells"),
        F.sum(F.col("n_versions") - 1).alias("n_stale"),
        (n_row_keys - F.count("*")).alias("n_rows_missing"),
        F.count_if(~F.is_valid_utf8(F.col("value").cast("string"))).alias("n_invalid_utf8"),
    )
