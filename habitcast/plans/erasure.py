"""Erasing everything stored about given users."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.plans.activity import ACTIVITY_CELLS_TO_ROWS_SQL, TOP_ACTIVE_USERS_SQL, top_active_users
from habitcast.plans.forecasts import FORECAST_TABLE
from habitcast.plans.products import PRODUCT_TABLE, VIEW_CELLS_TO_ROWS_SQL
from habitcast.plans.times import TIME_TABLE
from habitcast.session import Stage, ensure_utc, join_path, path_exists
from habitcast.sources.cells import cells_to_rows
from habitcast.sources.sinks import read_sink, report, sink_location, write_table
from habitcast.sources.snapshots import current_folder
from habitcast.sources.tables import Store, read_input

FLAT_TABLES = ("user_times", "product_page_views", "product_view_log")
CELL_TABLES = ("activity_cells", "view_cells")
RESULT_TABLES = (PRODUCT_TABLE, TIME_TABLE, FORECAST_TABLE)


def erased_store(spark: SparkSession, target: str) -> Store:
    """The tables that :func:`erase_users` last wrote below ``target``, as input for any job."""
    return Store({name: current_folder(spark, join_path(target, name)) for name in (*FLAT_TABLES, *CELL_TABLES)})


def _names(requests: DataFrame, gone: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``_erase``: they name a requested pair, or an erased user id and no tenant."""
    tenant = F.col("enterpriseid") if "enterpriseid" in rows.columns else F.lit(None).cast("string")
    pair = requests.select(F.col("enterpriseid").alias("_tenant"), F.col("userid").alias("_user"), F.lit(True).alias("_pair"))
    alone = gone.select(F.col("userid").alias("_gone"))
    return (rows.join(pair, (tenant == F.col("_tenant")) & (F.col("userid") == F.col("_user")), "left")
            .join(alone, F.col("userid") == F.col("_gone"), "left")
            .withColumn("_erase", F.col("_pair").isNotNull() | (tenant.isNull() & F.col("_gone").isNotNull()))
            .select(*[rows[c] for c in rows.columns], "_erase"))


def _without_tenant(requests: DataFrame, named: Sequence[DataFrame]) -> DataFrame:
    """Requested user ids that no activity names with a tenant any more, once the requested pairs are gone."""
    both = reduce(DataFrame.union, [rows.select("enterpriseid", "userid") for rows in named])
    users = requests.select("userid").distinct()
    kept = both.where("enterpriseid is not null").join(users, "userid", "left_semi").distinct().join(
        requests, ["enterpriseid", "userid"], "left_anti")
    return users.join(kept, "userid", "left_anti")


def _erase_results(spark: SparkSession, stage: Stage, requests: DataFrame, gone: DataFrame, sink: str) -> None:
    location = sink_location(spark, sink)
    if location is not None and not path_exists(spark, location):
        return
    marked = _names(requests, gone, read_sink(spark, sink))
    if marked.where("_erase").isEmpty():
        return
    # a catalog table can't be overwritten while it is read
    write_table(stage.put(marked.where("not _erase").drop("_erase"), "results"), sink, "overwrite")


def erase_users(spark: SparkSession, root: str | Store, requests: DataFrame | None = None, target: str | None = None,
                results: Sequence[str] = RESULT_TABLES) -> DataFrame:
    """Erase all activity, views and results of tenant users, and list the removed rows.

    ``requests`` has ``enterpriseid`` and ``userid``, matched as exact text; requests without one of
    them are ignored. By default the most active user of every tenant is erased, which are often
    shared devices or crawlers. Activity that names a requested pair goes first. Rows that name the
    user id but no tenant, as all product views do, go too, unless activity under another tenant
    remains for that id: then they may be another person's.

    Every table is written without these rows below ``target`` (read them with :func:`erased_store`),
    and existing tables in ``results`` are overwritten. Each write takes effect in one step, so a
    stop leaves all tables readable, and running the same requests again completes the rest. Older
    versions of a table still hold the erased rows until whoever runs the store removes them.

    Returns ``(table_name, row_key, n_removed)``: the stored rows, or cells, removed under each key.
    """
    ensure_utc(spark)
    stage = Stage(spark, "erase-users")
    target = target or stage.root + "/tables"
    if requests is None:
        requests = top_active_users(spark, root, k=1)
    requests = stage.put(
        requests.select("enterpriseid", "userid").where("enterpriseid is not null and userid is not null").distinct(), "requests")

    tables = {name: read_input(spark, root, name) for name in (*FLAT_TABLES, *CELL_TABLES)}
    fields = {"activity_cells": ["enterpriseid", "userid"], "view_cells": ["userid"]}
    rows = {name: stage.put(cells_to_rows(tables[name], ids), name) for name, ids in fields.items()}
    gone = stage.put(_without_tenant(requests, [tables["user_times"], rows["activity_cells"]]), "gone")

    removed = []
    for name, table in tables.items():
        if name in rows:
            keys = stage.put(_names(requests, gone, rows[name]).where("_erase").select("row_key"), "keys")
            kept, erased = (table.join(keys, "row_key", how).select(*table.columns) for how in ("left_anti", "left_semi"))
        else:
            marked = _names(requests, gone, table)
            kept, erased = (marked.where(condition).drop("_erase") for condition in ("not _erase", "_erase"))
        counts = erased.groupBy("row_key").agg(F.count("*").alias("n_removed"))
        removed.append(stage.put(counts.select(F.lit(name).alias("table_name"), "row_key", "n_removed"), "removed"))
        write_table(kept, join_path(target, name), "overwrite")
    for sink in results:
        _erase_results(spark, stage, requests, gone, sink)
    report("erase_users", requests=requests.count(), tables=target)
    return reduce(DataFrame.union, removed)


# ---------------------------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views by name)

ERASE_USERS_SQL = (
    f"WITH req AS (SELECT enterpriseid, userid FROM ({TOP_ACTIVE_USERS_SQL}) WHERE rank = 1), "
    "act AS (SELECT 'user_times' AS table_name, row_key, enterpriseid, userid FROM user_times UNION ALL "
    f"SELECT 'activity_cells', row_key, enterpriseid, userid FROM ({ACTIVITY_CELLS_TO_ROWS_SQL})), "
    "left_over AS (SELECT userid FROM act WHERE enterpriseid IS NOT NULL AND userid IS NOT NULL "
    "AND (enterpriseid, userid) NOT IN (SELECT (enterpriseid, userid) FROM req)), "
    "gone AS (SELECT userid FROM req EXCEPT SELECT userid FROM left_over), "
    "named AS (SELECT * FROM act UNION ALL SELECT 'product_page_views', row_key, NULL, userid FROM product_page_views "
    "UNION ALL SELECT 'product_view_log', row_key, NULL, userid FROM product_view_log "
    f"UNION ALL SELECT 'view_cells', row_key, NULL, userid FROM ({VIEW_CELLS_TO_ROWS_SQL})), "
    "hit AS (SELECT n.table_name, n.row_key, count(*) AS n FROM named n WHERE "
    "EXISTS (SELECT 1 FROM req r WHERE r.enterpriseid = n.enterpriseid AND r.userid = n.userid) "
    "OR (n.enterpriseid IS NULL AND n.userid IN (SELECT userid FROM gone)) GROUP BY ALL), "
    "cells AS (SELECT 'activity_cells' AS table_name, row_key, count(*) AS n FROM activity_cells GROUP BY ALL "
    "UNION ALL SELECT 'view_cells', row_key, count(*) FROM view_cells GROUP BY ALL) "
    "SELECT table_name, row_key, coalesce(cells.n, hit.n) AS n_removed FROM hit LEFT JOIN cells USING (table_name, row_key)")
