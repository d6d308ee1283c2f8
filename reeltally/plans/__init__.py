"""Named queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that write tables also accept an ``output`` directory, which defaults to a scratch path.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL over the raw
tables. It is not designed to scale; the tests use it to verify the query's results.
"""
