"""Reference SQL (DuckDB dialect) for the change reports that return no row images.

Row images are left out on purpose: DuckDB reads JSON numbers as doubles, so a
20-digit decimal would not survive; those reports are checked against a
row-by-row replay in the tests instead.
"""

# Envelopes: tombstones skipped, one row per seq, topic parts 2 and 3 as database and table.
_ENV = """
env AS (
  SELECT seq, split_part(topic, '.', 2) AS database, nullif(split_part(topic, '.', 3), '') AS table_name,
         CASE json_extract_string(value, '$.op') WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update'
              WHEN 'd' THEN 'delete' WHEN 'r' THEN 'read' ELSE lower(json_extract_string(value, '$.op')) END AS type,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS commit_ms,
         coalesce(TRY_CAST(json_extract_string(value, '$.after.id') AS BIGINT),
                  TRY_CAST(json_extract_string(value, '$.before.id') AS BIGINT)) AS row_id,
         value
  FROM (SELECT DISTINCT ON (seq) * FROM db_changes WHERE value IS NOT NULL ORDER BY seq))
"""

DROP_DELETE_CHANGES_SQL = f"""WITH {_ENV}
SELECT seq, table_name, type FROM env WHERE type IS DISTINCT FROM 'delete'"""

TABLE_CHANGE_COUNTS_SQL = f"""WITH {_ENV}
SELECT database, table_name, type, DATE '1970-01-01' + CAST(floor(commit_ms / 86400000) AS INTEGER) AS day,
       count(*) AS changes, count(DISTINCT row_id) AS rows
FROM env GROUP BY ALL"""

USER_DIMENSION_HISTORY_SQL = f"""WITH {_ENV},
u AS (SELECT seq, row_id, type, commit_ms, value,
             lead(commit_ms) OVER (PARTITION BY row_id ORDER BY seq) AS valid_to_ms
      FROM env WHERE database = 'shop' AND table_name = 'user_info' AND row_id IS NOT NULL)
SELECT row_id AS id, CAST(row_number() OVER (PARTITION BY row_id ORDER BY seq) AS INTEGER) AS version,
       CASE json_type(value, '$.after.user_level') WHEN 'NULL' THEN NULL WHEN 'VARCHAR'
            THEN json_extract_string(value, '$.after.user_level')
            ELSE CAST(json_extract(value, '$.after.user_level') AS VARCHAR) END AS user_level,
       json_extract_string(value, '$.after.name') AS name,
       commit_ms AS valid_from_ms, valid_to_ms, valid_to_ms IS NULL AS is_current
FROM u WHERE type IN ('insert', 'read', 'update')"""

ORDER_STATUS_BY_DAY_SQL = f"""WITH {_ENV},
last AS (SELECT DISTINCT ON (row_id) * FROM env
         WHERE database = 'shop' AND table_name = 'order_info' AND row_id IS NOT NULL
         ORDER BY row_id, seq DESC)
SELECT substr(json_extract_string(value, '$.after.create_time'), 1, 10) AS day,
       json_extract_string(value, '$.after.order_status') AS order_status,
       count(*) AS orders,
       CAST(sum(TRY_CAST(json_extract_string(value, '$.after.total_amount') AS DECIMAL(38, 2))) AS DECIMAL(38, 2)) AS amount
FROM last WHERE type IS DISTINCT FROM 'delete' GROUP BY ALL"""


def _field(img: str, name: str) -> str:
    """A rule field of image ``img`` by name, ignoring case and underscores, trimmed."""
    key = (f"list_filter(json_keys(json_extract(value, '$.{img}')), "
           f"lambda k: lower(replace(k, '_', '')) = '{name.replace('_', '')}')[1]")
    return (f"trim(CASE WHEN json_type(value, '$.{img}') = 'OBJECT' THEN "
            f"json_extract_string(json_extract(value, '$.{img}'), '$.\"' || {key} || '\"') END)")


_RULE_FIELDS = ["source_table", "operate_type", "sink_type", "sink_table", "sink_columns", "sink_pk",
                "sink_extend"]

_RULES = f"""
renv AS (
  SELECT seq, split_part(topic, '.', 2) AS database, split_part(topic, '.', 3) AS table_name,
         CASE json_extract_string(value, '$.op') WHEN 'c' THEN 'insert' WHEN 'u' THEN 'update'
              WHEN 'd' THEN 'delete' WHEN 'r' THEN 'read' ELSE lower(json_extract_string(value, '$.op')) END AS type,
         CAST(json_extract(value, '$.ts_ms') AS BIGINT) AS commit_ms,
         json_type(value, '$.after') = 'OBJECT' AS has_after,
         json_type(value, '$.before') = 'OBJECT' AS has_before,
         {", ".join(f"{_field('after', f)} AS a_{f}" for f in _RULE_FIELDS)},
         {", ".join(f"{_field('before', f)} AS b_{f}" for f in _RULE_FIELDS[:2])}
  FROM rule_changes WHERE value IS NOT NULL),
rv AS (
  SELECT seq, commit_ms, a_source_table AS source_table, a_operate_type AS operate_type,
         a_sink_type AS sink_type, a_sink_table AS sink_table, a_sink_columns AS sink_columns,
         coalesce(a_sink_pk, 'id') AS sink_pk, coalesce(a_sink_extend, '') AS sink_extend
  FROM renv WHERE has_after),
ev AS (
  SELECT seq, commit_ms, 0 AS step, b_source_table AS source_table, b_operate_type AS operate_type,
         false AS sets
  FROM renv WHERE type IN ('update', 'delete') AND has_before
  UNION ALL
  SELECT seq, commit_ms, 1, a_source_table, a_operate_type, true
  FROM renv WHERE type IN ('read', 'insert', 'update') AND has_after),
iv AS (
  SELECT ev.*, lead(commit_ms) OVER (PARTITION BY source_table, operate_type
                                     ORDER BY commit_ms, seq, step) AS valid_to_ms
  FROM ev)
"""

RULES_SNAPSHOT_THEN_CHANGES_SQL = f"""WITH {_RULES}
SELECT seq, type, commit_ms, CASE WHEN has_after THEN a_source_table ELSE b_source_table END AS source_table,
       CASE WHEN has_after THEN a_operate_type ELSE b_operate_type END AS operate_type
FROM renv WHERE database = 'realtime_config' AND table_name = 'table_process'"""

PARSED_RULES_SQL = f"""WITH {_RULES}
SELECT seq, source_table, operate_type, sink_type, sink_table, sink_columns, sink_pk, sink_extend FROM rv"""

CURRENT_RULES_SQL = f"""WITH {_RULES},
last AS (SELECT DISTINCT ON (source_table, operate_type) * FROM ev
         ORDER BY source_table, operate_type, seq DESC, step DESC)
SELECT rv.source_table, rv.operate_type, rv.sink_type, rv.sink_table, rv.sink_columns, rv.sink_pk, rv.sink_extend
FROM last JOIN rv ON rv.seq = last.seq WHERE last.sets"""

DIMENSION_SCHEMAS_SQL = f"""WITH {_RULES},
ok AS (SELECT *, list_transform(string_split(sink_columns, ','), lambda c: trim(c)) AS names FROM rv
       WHERE sink_type = 'hbase' AND regexp_full_match(sink_table, '[A-Za-z_][A-Za-z0-9_]*')),
f AS (SELECT DISTINCT ON (sink_table) * FROM ok WHERE list_contains(names, sink_pk) ORDER BY sink_table, seq)
SELECT sink_table, array_to_string(names, ',') AS columns, sink_pk AS pk, sink_extend AS extend FROM f"""

_MATCHED = f"""{_RULES},
{_ENV},
ch AS (SELECT seq, table_name, type, commit_ms FROM env WHERE database = 'shop' AND type IS DISTINCT FROM 'delete'),
m AS (
  SELECT ch.seq, ch.table_name, ch.type, iv.seq AS rule_version
  FROM ch LEFT JOIN iv ON iv.sets AND iv.source_table = ch.table_name AND iv.operate_type = ch.type
                      AND iv.commit_ms <= ch.commit_ms
                      AND (iv.valid_to_ms IS NULL OR ch.commit_ms < iv.valid_to_ms)),
mr AS (SELECT m.*, rv.sink_type, rv.sink_table, rv.sink_pk,
              list_transform(string_split(rv.sink_columns, ','), lambda c: trim(c)) AS names
       FROM m LEFT JOIN rv ON rv.seq = m.rule_version),
routed AS (
  SELECT *, CASE WHEN rule_version IS NULL THEN 'no_rule'
                 WHEN sink_type = 'kafka' THEN NULL
                 WHEN sink_type IS DISTINCT FROM 'hbase' THEN 'unsupported_sink'
                 WHEN NOT coalesce(regexp_full_match(sink_table, '[A-Za-z_][A-Za-z0-9_]*'), false) THEN 'bad_table'
                 WHEN NOT coalesce(list_contains(names, sink_pk), false) THEN 'bad_key' END AS reason
  FROM mr)
"""

MATCHED_RULES_SQL = f"""WITH {_MATCHED}
SELECT seq, table_name, type, rule_version, sink_type, sink_table FROM mr"""

UNROUTED_CHANGES_SQL = f"""WITH {_MATCHED}
SELECT seq, table_name, type, reason FROM routed WHERE reason IS NOT NULL"""

WRITE_BY_TOPIC_SQL = f"""WITH {_MATCHED}
SELECT seq, CASE WHEN reason IS NULL THEN sink_table ELSE 'dwd_default' END AS topic
FROM routed WHERE reason IS NOT NULL OR sink_type = 'kafka'"""
