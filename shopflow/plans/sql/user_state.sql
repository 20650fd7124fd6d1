-- Every buyer with the id of the first order.
WITH firsts AS (
  SELECT user_id, id AS first_order_id FROM (SELECT DISTINCT id, user_id, create_time FROM order_info)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1)
SELECT user_id, '1' AS if_consumed, first_order_id FROM firsts
