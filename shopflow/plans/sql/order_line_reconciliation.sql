-- Per header: received lines, their list value and status.
WITH h AS (SELECT DISTINCT id, original_total_amount FROM order_info),
l AS (SELECT DISTINCT id, order_id, order_price, sku_num FROM order_detail),
g AS (SELECT order_id, count(*) AS n, sum(order_price * sku_num) AS o FROM l GROUP BY order_id)
SELECT h.id, CAST(coalesce(g.n, 0) AS BIGINT) AS line_count, CAST(coalesce(g.o, 0) AS DECIMAL(38,2)) AS origin_sum,
  h.original_total_amount,
  CASE WHEN coalesce(g.n, 0) = 0 THEN 'no_lines'
       WHEN g.o = h.original_total_amount THEN 'complete'
       WHEN g.o < h.original_total_amount THEN 'short' ELSE 'over' END AS status
FROM h LEFT JOIN g ON g.order_id = h.id
