"""Named queries. Each takes a SparkSession and a directory of input tables, and returns a DataFrame.

Queries that write output use a new scratch workspace and return the data read back from it. Most queries are followed
by equivalent DuckDB SQL, which the tests use as a reference implementation.
"""
