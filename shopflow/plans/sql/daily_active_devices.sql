-- Each device's earliest start log per UTC day (ties by offset).
WITH m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
d AS (
  SELECT msg_offset, v,
    CASE WHEN json_type(v, '$.common.mid') = 'VARCHAR' THEN json_extract_string(v, '$.common.mid') END AS mid,
    CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p WHERE json_type(v) = 'OBJECT' AND coalesce(json_type(v, '$.start') <> 'NULL', false)),
s AS (
  SELECT msg_offset, mid,
    json_extract_string(v, '$.common.uid') AS uid, json_extract_string(v, '$.common.ar') AS ar,
    json_extract_string(v, '$.common.ch') AS ch, json_extract_string(v, '$.common.vc') AS vc,
    DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS dt,
    lpad(CAST((ts % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr, '00' AS mi, ts
  FROM d WHERE mid IS NOT NULL AND ts IS NOT NULL)
SELECT mid, uid, ar, ch, vc, dt, hr, mi, ts FROM s
QUALIFY row_number() OVER (PARTITION BY dt, mid ORDER BY ts, msg_offset) = 1
