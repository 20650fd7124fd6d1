-- Order-header inserts of the change feed as typed headers; rows without a usable id left out.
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
    CASE WHEN json_type(v, '$.id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.id') AS BIGINT) WHEN json_type(v, '$.id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.id'), '[0-9]+') THEN TRY_CAST(json_extract_string(v, '$.id') AS BIGINT) END AS id,
    CASE WHEN json_type(v, '$.province_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.province_id') AS BIGINT) WHEN json_type(v, '$.province_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.province_id'), '[0-9]+') THEN TRY_CAST(json_extract_string(v, '$.province_id') AS BIGINT) END AS province_id,
    json_extract_string(v, '$.order_status') AS order_status,
    CASE WHEN json_type(v, '$.user_id') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract(v, '$.user_id') AS BIGINT) WHEN json_type(v, '$.user_id') = 'VARCHAR' AND regexp_full_match(json_extract_string(v, '$.user_id'), '[0-9]+') THEN TRY_CAST(json_extract_string(v, '$.user_id') AS BIGINT) END AS user_id,
    CASE WHEN json_type(v, '$.final_total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(v, '$.final_total_amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.final_total_amount')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(v, '$.final_total_amount')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) END AS final_total_amount,
    CASE WHEN json_type(v, '$.benefit_reduce_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(v, '$.benefit_reduce_amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.benefit_reduce_amount')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(v, '$.benefit_reduce_amount')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) END AS benefit_reduce_amount,
    CASE WHEN json_type(v, '$.original_total_amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(v, '$.original_total_amount') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.original_total_amount')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(v, '$.original_total_amount')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) END AS original_total_amount,
    CASE WHEN json_type(v, '$.feight_fee') IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR (json_type(v, '$.feight_fee') = 'VARCHAR' AND regexp_full_match(trim(json_extract_string(v, '$.feight_fee')), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) THEN TRY_CAST(round(TRY_CAST(trim(json_extract_string(v, '$.feight_fee')) AS DECIMAL(38,10)), 2) AS DECIMAL(16,2)) END AS feight_fee,
    timezone('UTC', try_strptime(CASE WHEN json_type(v, '$.expire_time') = 'VARCHAR' THEN json_extract_string(v, '$.expire_time') END, '%Y-%m-%d %H:%M:%S')) AS expire_time,
    timezone('UTC', try_strptime(CASE WHEN json_type(v, '$.create_time') = 'VARCHAR' THEN json_extract_string(v, '$.create_time') END, '%Y-%m-%d %H:%M:%S')) AS create_time,
    timezone('UTC', try_strptime(CASE WHEN json_type(v, '$.operate_time') = 'VARCHAR' THEN json_extract_string(v, '$.operate_time') END, '%Y-%m-%d %H:%M:%S')) AS operate_time
  FROM r WHERE tbl = 'order_info' AND type = 'insert' AND reason IS NULL)
SELECT * FROM o WHERE id IS NOT NULL
