"""Predefined queries and jobs over a collection folder. Each is a function that takes ``(spark, data_dir)``.

Jobs that write tables also take an ``output_folder``; by default they write under the shared checkpoint folder.
Where a query can be expressed in SQL, a ``*_SQL`` constant next to the function holds the DuckDB equivalent, which
the tests use as an independent reference implementation.
"""
