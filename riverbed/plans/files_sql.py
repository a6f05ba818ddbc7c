"""Reference SQL (DuckDB dialect) for the file reports that need no text decoding."""

SMALL_FILE_INVENTORY_SQL = """
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS folder,
       count(*) AS files,
       count(*) FILTER (WHERE length = 0) AS empty_files,
       CAST(sum(length) AS BIGINT) AS total_bytes,
       max(length) AS max_bytes,
       count(*) FILTER (WHERE regexp_matches(regexp_extract(path, '([^/]*)$', 1), '^[_.]')) AS hidden_files
FROM small_files
GROUP BY 1
"""

WAREHOUSE_TABLE_SCAN_SQL = """
SELECT id, name FROM hive_users
"""
