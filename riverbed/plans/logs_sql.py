"""Reference SQL (DuckDB dialect) for the behaviour-log reports over ``base_log``."""


def _text(doc: str, path: str) -> str:
    """A JSON member as text: a string's content, other values' JSON text, NULL if absent/null."""
    return (f"CASE json_type({doc}, '{path}') WHEN 'NULL' THEN NULL "
            f"WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END")


# Lines classified, first matching reason wins; clean lines carry the corrected flag.
_LINES = f"""
p AS (
  SELECT seq, value, arrived_at,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false) AS obj
  FROM base_log),
q AS (
  SELECT *,
    CASE WHEN obj THEN json_type(value, '$.common.mid') END AS mid_t,
    CASE WHEN obj THEN json_type(value, '$.start') END AS start_t,
    CASE WHEN obj THEN json_extract_string(value, '$.start') END AS start_s,
    CASE WHEN obj THEN json_type(value, '$.displays') END AS disp_t,
    CASE WHEN obj AND json_type(value, '$.displays') = 'ARRAY'
         THEN json_array_length(value, '$.displays') END AS disp_n,
    CASE WHEN obj THEN json_type(value, '$.page') END AS page_t
  FROM p),
c AS (
  SELECT *, (start_t IS NOT NULL AND start_t <> 'NULL'
             AND NOT (start_t = 'VARCHAR' AND start_s = '')) AS is_start
  FROM q),
r AS (
  SELECT *, CASE
     WHEN NOT obj THEN 'not_object'
     WHEN mid_t IS DISTINCT FROM 'VARCHAR' THEN 'missing_mid'
     WHEN NOT is_start AND disp_t IS NOT NULL AND disp_t <> 'NULL' AND disp_t <> 'ARRAY' THEN 'bad_displays'
     WHEN NOT is_start AND coalesce(disp_n, 0) > 0 AND page_t IS DISTINCT FROM 'OBJECT' THEN 'missing_page'
  END AS reason
  FROM c),
cl AS (
  SELECT seq, value, arrived_at, is_start, disp_n,
    json_extract_string(value, '$.common.mid') AS mid,
    {_text('value', '$.common.is_new')} AS is_new_in,
    coalesce(json_type(value, '$.common.is_new') = 'VARCHAR'
             AND json_extract_string(value, '$.common.is_new') = '1', false) AS claim,
    CASE WHEN json_type(value, '$.ts') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(json_extract(value, '$.ts') AS BIGINT) END AS ts_ms,
    {_text('value', '$.page.page_id')} AS page_id,
    {_text('value', '$.page.last_page_id')} AS last_page_id
  FROM r WHERE reason IS NULL),
fl AS (
  SELECT *,
    CASE WHEN claim THEN CASE WHEN seq = min(CASE WHEN claim THEN seq END) OVER (PARTITION BY mid)
                              THEN '1' ELSE '0' END
         ELSE is_new_in END AS is_new,
    coalesce(DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER),
             CAST(timezone('UTC', arrived_at) AS DATE)) AS day
  FROM cl),
disp AS (
  SELECT seq, page_id, pos, e FROM (
    SELECT seq, page_id,
           unnest(CAST(json_extract(value, '$.displays') AS JSON[])) AS e,
           unnest(range(1, CAST(disp_n AS BIGINT) + 1)) AS pos
    FROM fl WHERE NOT is_start AND disp_n > 0)
  WHERE json_type(e) = 'OBJECT')
"""

DIRTY_LOG_LINES_SQL = f"WITH {_LINES} SELECT seq, reason, value FROM r WHERE reason IS NOT NULL"

NEW_VISITOR_FLAGS_SQL = f"WITH {_LINES} SELECT seq, mid, is_new_in, is_new FROM fl"

START_LOG_ROWS_SQL = f"""WITH {_LINES}
SELECT seq, mid, is_new, {_text('value', '$.start.entry')} AS entry FROM fl WHERE is_start"""

PAGE_LOG_ROWS_SQL = f"""WITH {_LINES}
SELECT seq, mid, is_new, page_id, last_page_id, CAST(coalesce(disp_n, 0) AS INTEGER) AS displays
FROM fl WHERE NOT is_start"""

DISPLAY_LOG_ROWS_SQL = f"""WITH {_LINES}
SELECT seq, CAST(pos AS INTEGER) AS pos, page_id,
       {_text('e', '$.item')} AS item, {_text('e', '$.item_type')} AS item_type,
       {_text('e', '$.display_type')} AS display_type,
       TRY_CAST(json_extract_string(e, '$.order') AS BIGINT) AS display_order
FROM disp"""

REFINE_BEHAVIOUR_LOG_SQL = f"""WITH {_LINES}
SELECT 'dirty' AS stream, seq, 0 AS pos, NULL AS mid, NULL AS is_new, NULL AS page_id, reason
FROM r WHERE reason IS NOT NULL
UNION ALL
SELECT CASE WHEN is_start THEN 'start' ELSE 'page' END, seq, 0, mid, is_new,
       CASE WHEN NOT is_start THEN page_id END, NULL
FROM fl
UNION ALL
SELECT 'display', seq, CAST(pos AS INTEGER), NULL, NULL, page_id, NULL FROM disp"""

DUPLICATE_LOG_PAYLOADS_SQL = """
SELECT min(seq) AS first_seq, count(*) AS copies, max(seq) AS last_seq
FROM base_log GROUP BY value HAVING count(*) > 1"""

DAILY_ACTIVE_DEVICES_SQL = f"""WITH {_LINES}
SELECT day, count(DISTINCT mid) AS devices, count(*) AS events,
       count(*) FILTER (WHERE is_start) AS start_events,
       count(*) FILTER (WHERE NOT is_start) AS page_events
FROM fl GROUP BY day"""

DAILY_NEW_DEVICES_SQL = f"""WITH {_LINES}
SELECT day, count(*) FILTER (WHERE is_new = '1') AS new_devices, count(*) FILTER (WHERE claim) AS claims
FROM fl GROUP BY day HAVING count(*) FILTER (WHERE is_new = '1') > 0"""

PAGE_VIEW_COUNTS_SQL = f"""WITH {_LINES}
SELECT day, page_id, count(*) AS views, count(DISTINCT mid) AS devices,
       CAST(sum(CASE WHEN json_type(value, '$.page.during_time') IN ('BIGINT', 'UBIGINT')
                     THEN TRY_CAST(json_extract(value, '$.page.during_time') AS BIGINT) END) AS BIGINT) AS during_ms
FROM fl WHERE NOT is_start AND page_id IS NOT NULL GROUP BY day, page_id"""

DISPLAY_ITEM_COUNTS_SQL = f"""WITH {_LINES},
d AS (SELECT seq, page_id, {_text('e', '$.item')} AS item, {_text('e', '$.item_type')} AS item_type FROM disp),
t AS (SELECT item_type, item, count(*) AS displays, count(DISTINCT seq) AS page_views FROM d GROUP BY ALL),
pc AS (SELECT item_type, item, page_id, count(*) AS n FROM d WHERE page_id IS NOT NULL
       GROUP BY item_type, item, page_id),
pp AS (SELECT item_type, item, page_id,
              row_number() OVER (PARTITION BY item_type, item ORDER BY n DESC, page_id) AS k FROM pc)
SELECT t.item_type, t.item, t.displays, t.page_views, pp.page_id AS top_page
FROM t LEFT JOIN pp ON pp.item_type IS NOT DISTINCT FROM t.item_type
                   AND pp.item IS NOT DISTINCT FROM t.item AND pp.k = 1"""

START_ENTRY_COUNTS_SQL = f"""WITH {_LINES}
SELECT day, {_text('value', '$.start.entry')} AS entry, count(*) AS starts,
       avg(CASE WHEN json_type(value, '$.start.loading_time') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(json_extract(value, '$.start.loading_time') AS DOUBLE) END) AS avg_loading_ms
FROM fl WHERE is_start GROUP BY ALL"""

BOUNCE_VISITS_SQL = f"""WITH {_LINES},
pg AS (SELECT seq, mid, ts_ms, last_page_id FROM fl WHERE NOT is_start AND ts_ms IS NOT NULL)
SELECT e.seq, e.mid, e.ts_ms FROM pg e
WHERE e.last_page_id IS NULL
  AND NOT EXISTS (SELECT 1 FROM pg o WHERE o.mid = e.mid AND o.ts_ms > e.ts_ms
                                       AND o.ts_ms <= e.ts_ms + 10000)"""

LATE_LOG_LINES_SQL = f"""WITH {_LINES}
SELECT seq, mid, ts_ms, epoch_ms(arrived_at) - ts_ms AS lag_ms
FROM fl WHERE ts_ms IS NOT NULL AND epoch_ms(arrived_at) - ts_ms > 3600000"""

JSON_FIELD_INVENTORY_SQL = """
WITH o AS (SELECT value FROM base_log
           WHERE coalesce(CASE WHEN json_valid(value) THEN json_type(value) = 'OBJECT' END, false)),
k AS (SELECT value, unnest(json_keys(value)) AS field FROM o),
t AS (SELECT field, json_type(json_extract(value, '$."' || replace(field, '"', '\\"') || '"')) AS jt FROM k)
SELECT field, CASE jt WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
                      WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null' ELSE 'number' END AS kind,
       count(*) AS lines
FROM t GROUP BY ALL"""

NEW_VISITOR_CLAIM_AUDIT_SQL = f"""WITH {_LINES}
SELECT mid, count(*) FILTER (WHERE claim) AS claims,
       count(*) FILTER (WHERE claim AND is_new = '1') AS kept,
       min(CASE WHEN claim THEN seq END) AS first_claim_seq, count(*) AS lines
FROM fl GROUP BY mid HAVING count(*) FILTER (WHERE claim) > 0"""

UNIQUE_VISITORS_SQL = f"""WITH {_LINES},
e AS (SELECT mid, DATE '1970-01-01' + CAST(floor(ts_ms / 86400000) AS INTEGER) AS day, seq, page_id
      FROM fl WHERE NOT is_start AND last_page_id IS NULL AND ts_ms IS NOT NULL)
SELECT DISTINCT ON (mid, day) mid, day, seq, page_id FROM e ORDER BY mid, day, seq"""
