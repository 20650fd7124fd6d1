-- Active devices per day by channel and version of the day's first start.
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
f AS (SELECT * FROM s WHERE has_start QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_offset) = 1)
SELECT dt, json_extract_string(v, '$.common.ch') AS ch, json_extract_string(v, '$.common.vc') AS vc, count(*) AS dau FROM f GROUP BY ALL
