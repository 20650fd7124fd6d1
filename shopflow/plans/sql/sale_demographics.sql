-- Count and share of the sales search's lines by gender and by age group.
WITH users AS (
  SELECT id, user_level, birthday, gender,
    CASE WHEN birthday IS NULL THEN NULL
         WHEN floor(date_diff('day', birthday, DATE '${AS_OF}') / 365) < 20 THEN '20岁及以下'
         WHEN floor(date_diff('day', birthday, DATE '${AS_OF}') / 365) > 30 THEN '30岁以上'
         ELSE '21岁到30岁' END AS age_group,
    CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
  FROM (SELECT * FROM user_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)),
h AS (SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_info),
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
  FROM s3),
m AS (
  SELECT a.order_detail_id, a.order_id, a.create_time, a.sku_id, a.sku_name, a.sku_num, a.final_detail_amount,
    u.gender_name AS user_gender, u.age_group AS user_age_group
  FROM a LEFT JOIN users u ON u.id = a.user_id
  WHERE a.dt = DATE '${REPORT_DAY}' AND list_bool_and(list_transform(string_split_regex(trim(lower('${SEARCH_KEYWORD}')), '\s+'),
        lambda t: t = '' OR contains(lower(a.sku_name), t)))),
n AS (SELECT count(*) AS total FROM m),
g AS (
  SELECT 'gender' AS dimension, user_gender AS label, count(*) AS lines FROM m GROUP BY user_gender
  UNION ALL
  SELECT 'age_group', user_age_group, count(*) FROM m GROUP BY user_age_group)
SELECT dimension, label, CAST(lines AS BIGINT) AS lines, CAST(lines AS DOUBLE) / total AS share FROM g, n
