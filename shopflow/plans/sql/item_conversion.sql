-- Displays, views and orders of each SKU.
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
e AS (SELECT unnest(CAST(json_extract(v, '$.displays') AS JSON[])) AS x FROM s WHERE json_type(v, '$.displays') = 'ARRAY'),
a AS (
  SELECT CASE WHEN json_type(x, '$.item') IN ('UBIGINT', 'BIGINT') OR (json_type(x, '$.item') = 'VARCHAR' AND regexp_full_match(json_extract_string(x, '$.item'), '[0-9]+')) THEN TRY_CAST(json_extract_string(x, '$.item') AS BIGINT) END AS sku_id, 1 AS d, 0 AS w, 0 AS o FROM e
  UNION ALL SELECT CASE WHEN json_type(v, '$.page.item') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.page.item') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.page.item'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.page.item') AS BIGINT) END, 0, 1, 0 FROM s
  UNION ALL SELECT sku_id, 0, 0, 1 FROM (SELECT DISTINCT sku_id, order_id FROM order_detail WHERE order_id IS NOT NULL)),
g AS (SELECT sku_id, CAST(sum(d) AS BIGINT) AS displays, CAST(sum(w) AS BIGINT) AS views, CAST(sum(o) AS BIGINT) AS orders FROM a WHERE sku_id IS NOT NULL GROUP BY sku_id)
SELECT *, views / nullif(displays, 0) AS view_rate, orders / nullif(views, 0) AS order_rate FROM g
