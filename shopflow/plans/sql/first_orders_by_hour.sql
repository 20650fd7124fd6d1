-- First orders of the report day by hour of creation.
WITH f AS (
  SELECT timezone('UTC', create_time) AS t FROM order_info
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1)
SELECT CAST(t AS DATE) AS dt, strftime(t, '%H') AS hr, count(*) AS first_orders
FROM f WHERE CAST(t AS DATE) = DATE '${REPORT_DAY}' GROUP BY ALL
