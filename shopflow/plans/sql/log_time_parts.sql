-- UTC day and two-digit hour of every distinct message with a readable epoch-ms time.
WITH m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
t AS (
  SELECT msg_offset,
    CASE WHEN json_type(v) <> 'OBJECT' THEN NULL
         WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p)
SELECT msg_offset, ts,
  DATE '1970-01-01' + CAST(ts // 86400000 AS INTEGER) AS dt,
  lpad(CAST((ts % 86400000) // 3600000 AS VARCHAR), 2, '0') AS hr
FROM t WHERE ts IS NOT NULL
