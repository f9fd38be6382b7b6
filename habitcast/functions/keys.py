"""Keys: tenant-scoped keys, output row keys and collision-free integer id codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_SEPARATOR = "::"
ROW_KEY_PREFIX = "P1-"
INT_CODE_LIMIT = 2**31


def tenant_key(tenant: Column | str, value: Column | str) -> Column:
    """``tenant + '::' + value``; null when a part is null or the tenant id contains ':'.

    Rejecting ':' in tenant ids makes the key unambiguous: the first '::' always ends the
    tenant, so ids after it may themselves contain '::'.
    """
    tenant = F.col(tenant) if isinstance(tenant, str) else tenant
    value = F.col(value) if isinstance(value, str) else value
    return F.when(~tenant.contains(":"), F.concat(tenant, F.lit(KEY_SEPARATOR), value))


def split_tenant_key(key: Column | str) -> tuple[Column, Column]:
    """Split a tenant key at its first '::' into (tenant, rest); both null for a null key."""
    key = F.col(key) if isinstance(key, str) else key
    pos = F.locate(KEY_SEPARATOR, key)
    found = pos > 0
    tenant = F.when(found, key.substr(F.lit(1), pos - 1))
    rest = F.when(found, key.substr(pos + len(KEY_SEPARATOR), F.length(key) + 1))
    return tenant, rest


def _uuid_layout(hex32: Column) -> Column:
    return F.concat_ws(
        "-",
        F.substring(hex32, 1, 8), F.substring(hex32, 9, 4), F.substring(hex32, 13, 4),
        F.substring(hex32, 17, 4), F.substring(hex32, 21, 12),
    )


def content_row_key(*cols: Column | str) -> Column:
    """``'P1-'`` plus UUID-shaped text derived from the given columns only.

    Each part is length-prefixed before hashing, so ``(a, bc)`` and ``(ab, c)`` differ and a null
    part differs from any text. The same content gives the same key in every run and on every
    partitioning, which makes overwriting a result table repeatable.
    """
    parts = []
    for c in cols:
        c = F.col(c) if isinstance(c, str) else c
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.length(text).cast("string"), F.lit(":"), text), F.lit("~")))
    digest = F.md5(F.concat_ws("|", *parts).cast("binary"))
    return F.concat(F.lit(ROW_KEY_PREFIX), _uuid_layout(digest))


def random_row_key() -> Column:
    """``'P1-'`` plus a random UUID, distinct per row (append-only outputs)."""
    return F.concat(F.lit(ROW_KEY_PREFIX), F.expr("uuid()"))


def encode_ids(df: DataFrame, col: str, code_col: str = "code", buckets: int = 1024) -> DataFrame:
    """Dictionary ``(col, code)`` giving each distinct non-null id a unique int in [0, 2^31).

    Ids are spread over ``buckets`` by their MD5; within a bucket they are numbered in id order,
    and ``code = number * buckets + bucket``. Numbering runs in parallel, one bucket per window
    partition, with no global sort and no single-task step. Codes are a function of the id set,
    so a dictionary belongs to the model trained with it. Exceeding the 32-bit range raises.
    """
    ids = df.select(F.col(col)).where(F.col(col).isNotNull()).distinct()
    bucket = (F.conv(F.substring(F.md5(F.col(col).cast("binary")), 1, 8), 16, 10).cast("long") % buckets)
    numbered = ids.withColumn("_bucket", bucket).withColumn(
        "_n", F.row_number().over(Window.partitionBy("_bucket").orderBy(col)) - 1
    )
    code = F.col("_n").cast("long") * buckets + F.col("_bucket")
    return numbered.select(
        col,
        F.when(code < INT_CODE_LIMIT, code.cast("int"))
        .otherwise(F.raise_error(F.lit("id dictionary exceeds the 32-bit code range")))
        .cast("int").alias(code_col),
    )


def decode_ids(df: DataFrame, dictionary: DataFrame, code_col: str, id_col: str,
               dict_code: str = "code") -> DataFrame:
    """Replace integer codes by their ids with an equi-join on the dictionary."""
    d = dictionary.select(F.col(dict_code).alias(code_col), F.col(id_col))
    return df.join(d, code_col, "inner")
