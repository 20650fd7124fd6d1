-- Kept changes of order lines as typed lines; rows without a usable id left out.
WITH b AS (SELECT DISTINCT seq, "table" AS tbl, type, data FROM binlog),
p AS (SELECT *, CASE WHEN json_valid(data) THEN data::JSON END AS v FROM b),
r AS (
  SELECT *, CASE
    WHEN v IS NULL OR json_type(v) <> 'OBJECT' OR len(json_keys(v)) = 0 THEN 'empty'
    WHEN type = 'delete' THEN 'delete'
    WHEN tbl = 'order_info' AND type IS DISTINCT FROM 'insert' THEN 'not_insert'
    WHEN tbl NOT IN ('order_info', 'order_detail', 'base_province', 'user_info', 'base_category3', 'base_trademark', 'spu_info', 'sku_info') THEN 'unlisted' END AS reason
  FROM p),
o AS (
  SELECT seq,
    CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(v, '$.order_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.order_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.order_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.order_id') AS BIGINT) END AS order_id,
    CASE WHEN json_type(v, '$.sku_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.sku_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.sku_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.sku_id') AS BIGINT) END AS sku_id,
    CASE WHEN json_type(v, '$.order_price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(v, '$.order_price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.order_price')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(v, '$.order_price')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) END AS order_price,
    CASE WHEN json_type(v, '$.sku_num') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.sku_num') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.sku_num'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.sku_num') AS BIGINT) END AS sku_num,
    json_extract_string(v, '$.sku_name') AS sku_name,
    timezone('UTC', try_strptime(CASE WHEN json_type(v, '$.create_time') = 'VARCHAR' THEN json_extract_string(v, '$.create_time') END, '%Y-%m-%d %H:%M:%S')) AS create_time
  FROM r WHERE tbl = 'order_detail' AND reason IS NULL)
SELECT * FROM o WHERE id IS NOT NULL
