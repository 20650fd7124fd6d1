-- All known lines allocated anew for every day of arrival, and each day's sums less those of the day before.
WITH h AS (SELECT * EXCLUDE (arrival_time), CAST(timezone('UTC', min(arrival_time)) AS DATE) AS came FROM order_info GROUP BY ALL),
l AS (SELECT * EXCLUDE (arrival_time), CAST(timezone('UTC', min(arrival_time)) AS DATE) AS came FROM order_detail GROUP BY ALL),
k AS (
  SELECT l.id AS order_detail_id, l.order_id, CAST(timezone('UTC', h.create_time) AS DATE) AS dt, greatest(l.came, h.came) AS known,
    CAST(round(l.order_price * 100) AS HUGEINT) * l.sku_num AS o_c,
    CAST(round(h.final_total_amount * 100) AS HUGEINT) AS f_c,
    CAST(round(h.original_total_amount * 100) AS HUGEINT) AS t_c
  FROM l JOIN h ON l.order_id = h.id),
j AS (SELECT * FROM k JOIN (SELECT DISTINCT known AS intake_dt FROM k) ON known <= intake_dt),
s1 AS (
  SELECT *,
    CASE WHEN t_c = 0 THEN 0 ELSE (2 * o_c * f_c + t_c) // (2 * t_c) END AS share,
    row_number() OVER (PARTITION BY order_id, intake_dt ORDER BY order_detail_id) AS pos,
    sum(o_c) OVER (PARTITION BY order_id, intake_dt ORDER BY order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_o
  FROM j),
s2 AS (
  SELECT *,
    coalesce(sum(share) OVER (PARTITION BY order_id, intake_dt ORDER BY order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before,
    (run_o = t_c AND (o_c > 0 OR pos = 1)) AS hit
  FROM s1),
s3 AS (
  SELECT *, sum(CASE WHEN hit THEN 1 ELSE 0 END) OVER (PARTITION BY order_id, intake_dt ORDER BY order_detail_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hits
  FROM s2),
a AS (
  SELECT *, CAST(CAST(CASE WHEN hit AND hits = 1 THEN f_c - before ELSE share END AS DECIMAL(18,0)) * 0.01 AS DECIMAL(16,2)) AS final_detail_amount
  FROM s3),
b AS (SELECT intake_dt, dt, count(*) FILTER (WHERE known = intake_dt) AS new_lines, sum(final_detail_amount) AS amount FROM a GROUP BY ALL),
c AS (SELECT intake_dt, dt, new_lines, CAST(amount - coalesce(lag(amount) OVER (PARTITION BY dt ORDER BY intake_dt), 0) AS DECIMAL(26,2)) AS amount_change FROM b)
SELECT * FROM c WHERE new_lines > 0
