"""End-to-end batch jobs; each is ``job(spark, root, ...) -> DataFrame``."""
