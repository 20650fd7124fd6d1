-- The start, page view, displayed items and error of each valid message.
WITH m AS (SELECT DISTINCT msg_offset, value FROM app_log),
p AS (SELECT msg_offset, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m),
d AS (
  SELECT msg_offset, v,
    CASE WHEN json_type(v, '$.common.mid') = 'VARCHAR' THEN json_extract_string(v, '$.common.mid') END AS mid,
    CASE WHEN json_type(v, '$.ts') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.ts') AS BIGINT)
         WHEN json_type(v, '$.ts') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.ts'), '[0-9]+')
           THEN TRY_CAST(json_extract_string(v, '$.ts') AS BIGINT) END AS ts
  FROM p WHERE json_type(v) = 'OBJECT'),
e AS (SELECT * FROM d WHERE mid IS NOT NULL AND ts IS NOT NULL),
i AS (SELECT *, json_extract(v, '$.displays[' || n || ']') AS one FROM e, range(CASE WHEN json_type(v, '$.displays') = 'ARRAY' THEN json_array_length(v, '$.displays')::BIGINT ELSE 0 END) AS r(n))
SELECT msg_offset, 'start' AS kind, 0 AS pos, mid, ts, NULL::VARCHAR AS page_id, NULL::VARCHAR AS item, NULL::BIGINT AS error_code FROM e WHERE json_type(v, '$.start') <> 'NULL'
UNION ALL SELECT msg_offset, 'page', 0, mid, ts, CASE WHEN json_type(v, '$.page.page_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN json_extract_string(v, '$.page.page_id') END, CASE WHEN json_type(v, '$.page.item') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN json_extract_string(v, '$.page.item') END, NULL FROM e WHERE json_type(v, '$.page') = 'OBJECT'
UNION ALL SELECT msg_offset, 'display', n::INTEGER, mid, ts, CASE WHEN json_type(v, '$.page.page_id') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN json_extract_string(v, '$.page.page_id') END, CASE WHEN json_type(one, '$.item') IN ('VARCHAR', 'UBIGINT', 'BIGINT') THEN json_extract_string(one, '$.item') END, NULL FROM i WHERE json_type(one) = 'OBJECT'
UNION ALL SELECT msg_offset, 'error', 0, mid, ts, NULL, NULL, CASE WHEN regexp_full_match(json_extract_string(v, '$.err.error_code'), '-?[0-9]+') AND (json_type(v, '$.err.error_code') <> 'VARCHAR' OR json_extract_string(v, '$.err.error_code') NOT LIKE '-%') THEN TRY_CAST(json_extract_string(v, '$.err.error_code') AS BIGINT) END FROM e WHERE json_type(v, '$.err') = 'OBJECT'
