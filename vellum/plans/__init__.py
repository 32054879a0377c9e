"""Complete jobs: ``job(spark, folder) -> DataFrame`` over the landed tables in ``folder``."""
