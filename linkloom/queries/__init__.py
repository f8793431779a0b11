"""Named queries over a directory of Parquet tables.

Every query is a function ``(spark, data_dir) -> DataFrame``. Queries that can be expressed in SQL
have a DuckDB reference statement named ``<QUERY>_SQL``, and the tests compare the two results.
"""
