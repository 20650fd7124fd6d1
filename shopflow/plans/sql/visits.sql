-- Visits of each device: its messages, cut after more than 30 minutes of silence.
WITH m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
d AS (
  SELECT msg_offset, v, coalesce(json_type(v, '$.start') <> 'NULL', false) AS has_start,
    CASE WHEN json_type(v, '$.page.page_id') = 'VARCHAR' THEN json_extract_string(v, '$.page.page_id') END AS page_id,
    CASE WHEN json_type(v, '$.common.mid') = 'VARCHAR' THEN json_extract_string(v, '$.common.mid') END AS mid,
    CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p WHERE json_type(v) = 'OBJECT'),
s AS (SELECT *, DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS dt FROM d WHERE mid IS NOT NULL AND ts IS NOT NULL),
o AS (SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY mid ORDER BY ts, msg_offset) > 1800000, true) AS opens FROM s),
n AS (SELECT *, sum(CAST(opens AS INTEGER)) OVER (PARTITION BY mid ORDER BY ts, msg_offset) AS visit FROM o)
SELECT mid, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS messages, count(*) FILTER (has_start) AS starts, count(page_id) AS pages,
  first(page_id ORDER BY ts, msg_offset) FILTER (page_id IS NOT NULL) AS entry_page,
  last(page_id ORDER BY ts, msg_offset) FILTER (page_id IS NOT NULL) AS exit_page
FROM n GROUP BY mid, visit
