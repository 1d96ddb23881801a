"""Job entry points that run over a directory of input tables: ``query(spark, data_dir) -> DataFrame``.

Queries that write use a scratch warehouse and never modify the input directory. Where a result can be
expressed in plain SQL, a ``*_SQL`` constant (DuckDB dialect) is defined next to the query, and the tests
assert that both return the same result.
"""
