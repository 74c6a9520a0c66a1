"""Named queries over a directory of archive tables; see `rookery.sources.tables`.

Every query is a function of `(spark, tables)` that returns a DataFrame. Queries that wrap a batch
or streaming job run the whole job in the shared scratch directory.

Most queries have a `<NAME>_SQL` constant with the equivalent DuckDB SQL. This reference SQL is
written for clarity, shares no code with the Spark jobs, and provides the expected results in tests.
"""
