"""Named queries: functions of `(spark, data_dir)` that run the library on a directory of tables.

Each subpackage defines its queries in `queries.py`. An adjacent `NAME.sql` contains the equivalent
DuckDB query, and the tests compare the two results.
"""
