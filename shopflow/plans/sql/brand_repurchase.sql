-- Buyers per brand, and those with two or more orders of it.
WITH o AS (
  SELECT DISTINCT k.tm_id, t.tm_name, h.user_id, h.id
  FROM order_detail l JOIN order_info h ON h.id = l.order_id
  LEFT JOIN (SELECT * FROM sku_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) k ON k.id = l.sku_id
  LEFT JOIN (SELECT * FROM base_trademark WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1) t ON t.tm_id = k.tm_id),
b AS (SELECT tm_id, tm_name, user_id, count(*) AS n FROM o GROUP BY ALL)
SELECT tm_id, tm_name, count(user_id) AS buyers, count(user_id) FILTER (n > 1) AS repeat_buyers,
  count(user_id) FILTER (n > 1) / nullif(count(user_id), 0) AS repeat_rate
FROM b GROUP BY ALL
