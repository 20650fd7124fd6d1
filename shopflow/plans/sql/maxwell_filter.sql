-- Keep-or-drop decision and reason of every distinct single-row change.
WITH b AS (SELECT DISTINCT seq, "table" AS tbl, type, data FROM binlog),
p AS (SELECT *, CASE WHEN json_valid(data) THEN data::JSON END AS v FROM b),
r AS (
  SELECT *, CASE
    WHEN v IS NULL OR json_type(v) <> 'OBJECT' OR len(json_keys(v)) = 0 THEN 'empty'
    WHEN type = 'delete' THEN 'delete'
    WHEN tbl = 'order_info' AND type IS DISTINCT FROM 'insert' THEN 'not_insert'
    WHEN tbl NOT IN ('order_info', 'order_detail', 'base_province', 'user_info', 'base_category3', 'base_trademark', 'spu_info', 'sku_info') THEN 'unlisted' END AS reason
  FROM p)
SELECT seq, reason IS NULL AS kept, reason FROM r
