-- Each line with its SKU's product, brand and category.
WITH skus AS (
  SELECT k.id, k.spu_id, k.price, k.sku_name, k.tm_id, k.category3_id, k.create_time,
    c.name AS category3_name, s.spu_name, t.tm_name
  FROM (SELECT * FROM sku_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) k
  LEFT JOIN (SELECT * FROM base_category3 WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c ON c.id = k.category3_id
  LEFT JOIN (SELECT * FROM spu_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) s ON s.id = k.spu_id
  LEFT JOIN (SELECT * FROM base_trademark WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1) t ON t.tm_id = k.tm_id),
l AS (SELECT DISTINCT id, sku_id FROM order_detail)
SELECT l.id, l.sku_id, k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name, k.category3_name
FROM l LEFT JOIN skus k ON k.id = l.sku_id
