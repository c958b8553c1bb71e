"""Predefined queries over a directory of retail tables. Each query is a function taking `(spark, data_dir)`.

Queries that produce files write them to the application's workspace and read them back as the result. Where a query
can be expressed in SQL, the matching `*_sql` module holds a DuckDB reference query, and the tests compare the two.
"""
