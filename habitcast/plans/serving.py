"""Jobs that hand results to the systems which serve them."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from habitcast.functions.keys import content_row_key
from habitcast.plans.forecasts import AS_OF, forecast_activity_times
from habitcast.plans.products import recommend_products_distinct, recommend_top_products_implicit
from habitcast.sources.cells import double_bytes, rows_to_cells
from habitcast.sources.sinks import Target, write_table
from habitcast.sources.tables import Store

PRODUCT_CELLS, FORECAST_CELLS = "product_recommendation_cells", "time_forecast_cells"


def publish_recommendation_cells(spark: SparkSession, root: str | Store, product_sink: str | Target = PRODUCT_CELLS,
                                 forecast_sink: str | Target = FORECAST_CELLS, as_of: datetime = AS_OF,
                                 version: int | None = None) -> DataFrame:
    """Publish product recommendations and activity forecasts as cells, one per field.

    Row keys depend only on whom and what a row is about, and ``version`` is the time of writing in
    epoch milliseconds, one for all cells of a run. Cells are appended, so a later run puts newer
    versions under the same keys. Text is stored as UTF-8, a product's score as an 8-byte double,
    a forecast's as the text '1'. Returns the cells of this run with the ``table_name`` of their
    results. A missing or empty input table stops the job before anything is written.
    """
    version = version or time.time_ns() // 1_000_000
    products = recommend_products_distinct(spark, root, sink=None).withColumn("score", double_bytes(F.col("score")))
    forecasts = forecast_activity_times(spark, root, sink=None, as_of=as_of).withColumns(
        {"row_key": content_row_key("enterpriseid", "userid"), "score": F.lit("1")})
    cells = {
        "product_recommendations": (rows_to_cells(products, ["userid", "productid", "score"], version=version), product_sink),
        "time_forecasts": (rows_to_cells(forecasts, ["enterpriseid", "userid", "next_times", "score"], version=version),
                           forecast_sink)}
    for table, sink in cells.values():
        write_table(table, sink, "append")
    named = [table.select(F.lit(name).alias("table_name"), "*") for name, (table, _) in cells.items()]
    return named[0].unionByName(named[1])


def plan_user_messages(spark: SparkSession, root: str | Store, as_of: datetime = AS_OF) -> DataFrame:
    """One message per tenant user: their best product not viewed yet, at the next time they should be active.

    ``send_at`` is null for users without an expected time, ``productid`` and ``score`` for those
    without a product. Views name no tenant, so a user id gets the same product in every tenant.
    """
    forecasts = forecast_activity_times(spark, root, sink=None, as_of=as_of)
    best = recommend_top_products_implicit(spark, root, k=1).select("userid", "productid", "score")
    first = F.nullif(F.substring_index("next_times", ",", 1), F.lit(""))
    return forecasts.select("enterpriseid", "userid", first.cast("timestamp").alias("send_at")).join(
        best, "userid", "left").select("enterpriseid", "userid", "send_at", "productid", "score")
