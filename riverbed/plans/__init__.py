"""Named jobs and reports.  Each public job takes ``(spark, tables_dir)`` and returns a DataFrame.

Modules beside the jobs hold reference SQL (DuckDB dialect, over the same
tables registered as views under their own names) that states what a report
returns; the test suite runs both and compares.
"""
