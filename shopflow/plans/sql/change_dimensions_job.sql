-- The last kept change of each dimension row, as typed columns.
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
  SELECT tbl AS source,
    CASE WHEN tbl = 'base_trademark' THEN CASE WHEN json_type(v, '$.tm_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.tm_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.tm_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.tm_id') AS BIGINT) END
      ELSE CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END END AS id,
    seq,
    CASE tbl WHEN 'base_trademark' THEN json_extract_string(v, '$.tm_name') WHEN 'spu_info' THEN json_extract_string(v, '$.spu_name') WHEN 'sku_info' THEN json_extract_string(v, '$.sku_name')
      WHEN 'user_info' THEN NULL ELSE json_extract_string(v, '$.name') END AS name,
    CASE WHEN tbl = 'base_province' THEN json_extract_string(v, '$.area_code') END AS area_code,
    CASE WHEN tbl = 'base_province' THEN json_extract_string(v, '$.iso_code') END AS iso_code,
    CASE WHEN tbl = 'base_province' THEN json_extract_string(v, '$.iso_3166_2') END AS iso_3166_2,
    CASE WHEN tbl = 'base_category3' THEN CASE WHEN json_type(v, '$.category2_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.category2_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.category2_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.category2_id') AS BIGINT) END END AS category2_id,
    CASE WHEN tbl = 'user_info' THEN json_extract_string(v, '$.user_level') END AS user_level,
    CASE WHEN tbl = 'user_info' THEN CASE WHEN regexp_full_match(json_extract_string(v, '$.birthday'), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(json_extract_string(v, '$.birthday') AS DATE) END END AS birthday,
    CASE WHEN tbl = 'user_info' THEN json_extract_string(v, '$.gender') END AS gender,
    CASE WHEN tbl = 'sku_info' THEN CASE WHEN json_type(v, '$.spu_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.spu_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.spu_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.spu_id') AS BIGINT) END END AS spu_id,
    CASE WHEN tbl = 'sku_info' THEN CASE WHEN json_type(v, '$.price') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(v, '$.price') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.price')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(v, '$.price')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) END END AS price,
    CASE WHEN tbl = 'sku_info' THEN CASE WHEN json_type(v, '$.tm_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.tm_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.tm_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.tm_id') AS BIGINT) END END AS tm_id,
    CASE WHEN tbl = 'sku_info' THEN CASE WHEN json_type(v, '$.category3_id') IN ('UBIGINT', 'BIGINT') OR (json_type(v, '$.category3_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.category3_id'), '[0-9]+')) THEN TRY_CAST(json_extract_string(v, '$.category3_id') AS BIGINT) END END AS category3_id,
    CASE WHEN tbl = 'sku_info' THEN timezone('UTC', try_strptime(CASE WHEN json_type(v, '$.create_time') = 'VARCHAR' THEN json_extract_string(v, '$.create_time') END, '%Y-%m-%d %H:%M:%S')) END AS create_time
  FROM r WHERE reason IS NULL AND tbl NOT IN ('order_info', 'order_detail'))
SELECT * FROM o WHERE id IS NOT NULL QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY seq DESC) = 1
