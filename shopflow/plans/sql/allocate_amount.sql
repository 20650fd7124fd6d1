-- Amount paid allocated over each order's lines, closing on the list total.
WITH h AS (SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_info),
l AS (SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_detail),
j AS (
  SELECT l.id AS order_detail_id, l.order_id, l.sku_id, l.order_price AS sku_price, l.sku_num, l.sku_name,
    h.user_id, h.province_id, h.order_status, h.create_time, CAST(timezone('UTC', h.create_time) AS DATE) AS dt,
    h.original_total_amount, h.final_total_amount,
    CAST(round(l.order_price * 100) AS HUGEINT) * l.sku_num AS o_c,
    CAST(round(h.final_total_amount * 100) AS HUGEINT) AS f_c,
    CAST(round(h.original_total_amount * 100) AS HUGEINT) AS t_c
  FROM l JOIN h ON l.order_id = h.id),
s1 AS (
  SELECT *,
    CASE WHEN t_c = 0 THEN 0 ELSE (2 * o_c * f_c + t_c) // (2 * t_c) END AS share,
    row_number() OVER (PARTITION BY order_id ORDER BY order_detail_id) AS pos,
    sum(o_c) OVER (PARTITION BY order_id ORDER BY order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_o
  FROM j),
s2 AS (
  SELECT *,
    coalesce(sum(share) OVER (PARTITION BY order_id ORDER BY order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
    (run_o = t_c AND (o_c > 0 OR pos = 1)) AS hit
  FROM s1),
s3 AS (
  SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY order_id ORDER BY order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits
  FROM s2),
a AS (
  SELECT *, CAST(CAST(CASE WHEN hit AND hits = 1 THEN f_c - before ELSE share END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS final_detail_amount
  FROM s3)
SELECT order_detail_id, order_id, final_detail_amount FROM a
