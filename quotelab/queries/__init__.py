"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

The data directory contains the Parquet tables listed in :data:`quotelab.sources.tables.TABLE_SCHEMAS`. Queries that
run a full job write its output to a new directory under ``spark.checkpoint.dir``. For queries expressible in plain
SQL, ``sql/<name>.sql`` contains a DuckDB reference implementation that the tests compare results against.
"""
