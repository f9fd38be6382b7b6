"""Training-error operators.

``join_predictions`` and ``mean_squared_error`` state the error report literally: every rating
joined with every prediction of its pair. The jobs compute the same numbers from per-pair sums
(``habitcast.plans.products.training_mse``), which never materialise the k x k rows of a pair
rated k times; these operators are the plain form, for ad-hoc checks on modest inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_predictions(ratings: DataFrame, scored: DataFrame) -> DataFrame:
    """``(user, item, rating, score)``: each rating with each prediction row of its pair."""
    return ratings.join(scored.select("user", "item", "score"), ["user", "item"], "inner")


def mean_squared_error(joined: DataFrame) -> DataFrame:
    """One row ``(mse, n)``: mean of ``(rating - score)^2`` over the joined rows, and their count."""
    return joined.agg(F.avg(F.pow(F.col("rating") - F.col("score"), 2)).alias("mse"), F.count("*").alias("n"))
