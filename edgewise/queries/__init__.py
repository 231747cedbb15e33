"""Named queries over a data folder containing the tables defined in ``sources.tables``.

A query is a function ``(spark, folder) -> DataFrame``. If it can be expressed in SQL, the adjacent constant
``<NAME>_SQL`` holds a straightforward DuckDB reference implementation; the tests compare the two.
"""
