"""Named queries over the stored feed tables.

Every query is a function ``(spark, tables_dir) -> DataFrame`` that reads ``trip_data``,
``trip_fare`` or ``feed_lines`` from ``<tables_dir>/<name>.parquet`` and returns its result
lazily.  Where the result can be stated in SQL, the module holds that SQL as a constant named
after what it computes; the tests run it with DuckDB over the same tables and compare.
"""
