"""habitcast: activity logs to product and time recommendations on Apache Spark.

The library is a set of plain functions over Spark DataFrames:

* ``habitcast.sources``   -- reading flat tables and wide-column cell tables, writing results;
* ``habitcast.functions`` -- column expressions for tenant keys, row keys and activity times;
* ``habitcast.operators`` -- reusable steps: cleaning, ratings, matrix factorisation, time grids,
  per-user forecasting;
* ``habitcast.plans``     -- end-to-end batch jobs, each a function ``job(spark, root)``;
* ``habitcast.streaming`` -- Structured Streaming variants of the jobs.
"""

__version__ = "0.1.0"
