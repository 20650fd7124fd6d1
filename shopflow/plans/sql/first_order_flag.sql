-- Every order with its buyer's first-order flag.
WITH firsts AS (
  SELECT user_id, id AS first_order_id FROM (SELECT DISTINCT id, user_id, create_time FROM order_info)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1),
o AS (SELECT DISTINCT id, user_id FROM order_info)
SELECT o.id, o.user_id, CASE WHEN f.first_order_id IS NOT NULL THEN '1' ELSE '0' END AS if_first_order
FROM o LEFT JOIN firsts f ON f.first_order_id = o.id
