"""Reference SQL (DuckDB dialect) for the live-stream reports.

Each constant states, over the raw tables registered as views under their own
names, what the report of the same name returns.  The tests run both and
compare the rows.
"""

# The gold rule: trimmed text that is an optional sign and ASCII digits, fitting a bigint.
_GOLD = ("CASE WHEN regexp_full_match(trim(gold), '[+-]?[0-9]+') "
         "THEN TRY_CAST(trim(gold) AS BIGINT) END")

READ_LIVE_SESSIONS_SQL = """
SELECT vid, uid, area, status,
       CASE WHEN regexp_full_match(trim(start_time), '[+-]?[0-9]+') THEN TRY_CAST(trim(start_time) AS BIGINT) END AS start_s,
       CASE WHEN regexp_full_match(trim(end_time), '[+-]?[0-9]+') THEN TRY_CAST(trim(end_time) AS BIGINT) END AS end_s,
       watch_num,
       CASE WHEN regexp_full_match(trim(share_num), '[+-]?[0-9]+') THEN TRY_CAST(trim(share_num) AS BIGINT) END AS share_count,
       type
FROM live_sessions
"""

READ_GIFT_RECORDS_SQL = f"""
SELECT uid, vid, good_id, {_GOLD} AS gold_amount, ({_GOLD}) IS NOT NULL AS gold_ok,
       "timestamp" AS ts, type
FROM gift_records
"""

SESSION_GOLD_SQL = f"""
SELECT vid, CAST(sum(a) AS BIGINT) AS gold, count(*) AS gifts
FROM (SELECT vid, {_GOLD} AS a FROM gift_records)
WHERE a IS NOT NULL AND vid IS NOT NULL
GROUP BY vid
"""

SESSION_HOST_JOIN_SQL = f"""
SELECT s.vid, s.uid, s.area, sg.gold
FROM live_sessions s JOIN ({SESSION_GOLD_SQL}) sg ON s.vid = sg.vid
"""

HOST_GOLD_SQL = f"""
SELECT uid, area, CAST(sum(gold) AS BIGINT) AS gold, count(*) AS sessions
FROM ({SESSION_HOST_JOIN_SQL})
GROUP BY uid, area
"""

HOST_RANK_SQL = f"""
SELECT area, uid, gold,
       CAST(row_number() OVER (PARTITION BY area ORDER BY gold DESC, uid) AS INTEGER) AS rank
FROM ({HOST_GOLD_SQL})
WHERE area IS NOT NULL
"""

TOP_HOSTS_SQL = f"""
SELECT area, rank, uid, gold FROM ({HOST_RANK_SQL}) WHERE rank <= 3
"""

HOST_LEADERBOARD_SQL = f"""
SELECT area, string_agg(uid || ':' || CAST(gold AS VARCHAR), ',' ORDER BY rank) AS top_n
FROM ({TOP_HOSTS_SQL})
GROUP BY area
"""

TOTAL_GOLD_SQL = f"""
SELECT CAST(sum(a) AS BIGINT) AS total, count(a) AS gifts
FROM (SELECT {_GOLD} AS a FROM gift_records)
"""

GOLD_DOUBLED_SQL = f"""
SELECT vid, CAST(2 * a AS BIGINT) AS doubled FROM (SELECT vid, {_GOLD} AS a FROM gift_records)
"""

EVEN_GOLD_GIFTS_SQL = f"""
SELECT uid, vid, a AS gold_amount
FROM (SELECT uid, vid, {_GOLD} AS a FROM gift_records)
WHERE a % 2 = 0
"""

DAILY_HOST_LEADERBOARD_SQL = f"""
WITH g AS (
  SELECT DATE '1970-01-01' + CAST(floor("timestamp" / 86400) AS INTEGER) AS day, vid, {_GOLD} AS a
  FROM gift_records WHERE "timestamp" IS NOT NULL),
sg AS (SELECT day, vid, sum(a) AS gold FROM g WHERE a IS NOT NULL AND vid IS NOT NULL GROUP BY day, vid),
t AS (SELECT sg.day, s.uid, s.area, CAST(sum(sg.gold) AS BIGINT) AS gold
      FROM sg JOIN live_sessions s ON s.vid = sg.vid
      WHERE s.area IS NOT NULL GROUP BY sg.day, s.uid, s.area),
r AS (SELECT day, area, uid, gold,
             row_number() OVER (PARTITION BY day, area ORDER BY gold DESC, uid) AS rank FROM t)
SELECT day, area, CAST(rank AS INTEGER) AS rank, uid, gold FROM r WHERE rank <= 3
"""

AREA_GOLD_SUMMARY_SQL = f"""
WITH s AS (SELECT DISTINCT * FROM live_sessions),
g AS (SELECT uid, vid, {_GOLD} AS a FROM gift_records)
SELECT s.area, CAST(sum(g.a) AS BIGINT) AS gold, count(*) AS gifts,
       count(DISTINCT g.uid) AS senders, count(DISTINCT g.vid) AS sessions,
       count(DISTINCT s.uid) AS hosts
FROM g JOIN s ON g.vid = s.vid
WHERE g.a IS NOT NULL
GROUP BY s.area
"""

TOP_SENDERS_PER_HOST_SQL = f"""
WITH p AS (SELECT DISTINCT vid, uid AS host FROM live_sessions),
g AS (SELECT uid, vid, {_GOLD} AS a FROM gift_records),
t AS (SELECT p.host, g.uid AS sender, CAST(sum(g.a) AS BIGINT) AS gold
      FROM g JOIN p ON g.vid = p.vid WHERE g.a IS NOT NULL GROUP BY p.host, g.uid),
r AS (SELECT host, sender, gold,
             row_number() OVER (PARTITION BY host ORDER BY gold DESC, sender) AS rank FROM t)
SELECT host, CAST(rank AS INTEGER) AS rank, sender, gold FROM r WHERE rank <= 3
"""

SESSION_DURATION_BY_AREA_SQL = """
WITH s AS (SELECT DISTINCT * FROM live_sessions),
d AS (SELECT area,
        CASE WHEN regexp_full_match(trim(start_time), '[0-9]+') THEN TRY_CAST(trim(start_time) AS BIGINT) END AS st,
        CASE WHEN regexp_full_match(trim(end_time), '[0-9]+') THEN TRY_CAST(trim(end_time) AS BIGINT) END AS en
      FROM s),
u AS (SELECT area, CASE WHEN st IS NOT NULL AND en IS NOT NULL AND en >= st THEN en - st END AS dur FROM d)
SELECT area, count(*) AS sessions, count(dur) AS timed,
       avg(dur) / 60.0 AS avg_minutes, max(dur) / 60.0 AS max_minutes
FROM u GROUP BY area
"""

GIFT_KIND_POPULARITY_SQL = f"""
SELECT good_id, count(*) AS gifts, count(a) AS valid_gifts, CAST(sum(a) AS BIGINT) AS gold,
       count(DISTINCT uid) AS senders
FROM (SELECT good_id, uid, {_GOLD} AS a FROM gift_records)
GROUP BY good_id
"""

ORPHAN_GIFTS_SQL = f"""
SELECT vid, count(*) AS gifts, CAST(sum(a) AS BIGINT) AS gold
FROM (SELECT vid, {_GOLD} AS a FROM gift_records) g
WHERE g.vid IS NULL OR NOT EXISTS (SELECT 1 FROM live_sessions s WHERE s.vid = g.vid)
GROUP BY vid
"""

BAD_GOLD_GIFTS_SQL = f"""
SELECT gold, count(*) AS lines FROM gift_records WHERE ({_GOLD}) IS NULL GROUP BY gold
"""
