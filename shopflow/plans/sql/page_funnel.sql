-- Devices per day that reach each page of the way to payment, in order.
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
w AS (SELECT mid, dt, page_id, (ts, msg_offset) AS pos FROM s WHERE page_id IS NOT NULL),
r1 AS (SELECT mid, dt, min(pos) AS pos FROM w WHERE page_id = 'good_detail' GROUP BY ALL),
r2 AS (SELECT w.mid, w.dt, min(w.pos) AS pos FROM w JOIN r1 r ON r.mid = w.mid AND r.dt = w.dt AND w.pos > r.pos WHERE page_id = 'cart' GROUP BY ALL),
r3 AS (SELECT w.mid, w.dt, min(w.pos) AS pos FROM w JOIN r2 r ON r.mid = w.mid AND r.dt = w.dt AND w.pos > r.pos WHERE page_id = 'trade' GROUP BY ALL),
r4 AS (SELECT w.mid, w.dt, min(w.pos) AS pos FROM w JOIN r3 r ON r.mid = w.mid AND r.dt = w.dt AND w.pos > r.pos WHERE page_id = 'payment' GROUP BY ALL),
u AS (SELECT dt, 1 AS step FROM r1 UNION ALL SELECT dt, 2 AS step FROM r2 UNION ALL SELECT dt, 3 AS step FROM r3 UNION ALL SELECT dt, 4 AS step FROM r4),
g AS (SELECT * FROM (SELECT DISTINCT dt FROM w), (VALUES (1, 'good_detail'), (2, 'cart'), (3, 'trade'), (4, 'payment')) p(step, page_id))
SELECT g.dt, g.step, g.page_id, count(u.step) AS devices FROM g LEFT JOIN u ON u.dt = g.dt AND u.step = g.step GROUP BY ALL
