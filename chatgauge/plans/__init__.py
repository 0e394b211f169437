"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data use a new directory under ``spark.checkpoint.dir``; to choose the location, call the
underlying job directly. Each module's ``*_sql`` counterpart provides DuckDB reference queries for the tests.
"""
