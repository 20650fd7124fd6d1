-- The period in which each version of a dimension row was in effect.
WITH v AS (
  SELECT 'base_province' AS source, id AS id, seq, op_ts FROM base_province WHERE op IS DISTINCT FROM 'delete'
  UNION ALL SELECT 'base_category3' AS source, id AS id, seq, op_ts FROM base_category3 WHERE op IS DISTINCT FROM 'delete'
  UNION ALL SELECT 'base_trademark' AS source, tm_id AS id, seq, op_ts FROM base_trademark WHERE op IS DISTINCT FROM 'delete'
  UNION ALL SELECT 'spu_info' AS source, id AS id, seq, op_ts FROM spu_info WHERE op IS DISTINCT FROM 'delete'
  UNION ALL SELECT 'sku_info' AS source, id AS id, seq, op_ts FROM sku_info WHERE op IS DISTINCT FROM 'delete'
  UNION ALL SELECT 'user_info' AS source, id AS id, seq, op_ts FROM user_info WHERE op IS DISTINCT FROM 'delete'),
p AS (
  SELECT source, id, seq, op_ts AS valid_from,
    min(op_ts) OVER (PARTITION BY source, id ORDER BY seq ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS valid_to
  FROM v)
SELECT source, id, seq, valid_from, valid_to FROM p WHERE valid_to IS NULL OR valid_from < valid_to
