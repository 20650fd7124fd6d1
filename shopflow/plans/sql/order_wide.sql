-- The line-level wide fact with allocated amounts.
WITH users AS (
  SELECT id, user_level, birthday, gender,
    CASE WHEN birthday IS NULL THEN NULL
         WHEN floor(date_diff('day', birthday, DATE '${AS_OF}') / 365) < 20 THEN '20岁及以下'
         WHEN floor(date_diff('day', birthday, DATE '${AS_OF}') / 365) > 30 THEN '30岁以上'
         ELSE '21岁到30岁' END AS age_group,
    CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
  FROM (SELECT * FROM user_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)),
firsts AS (
  SELECT user_id, id AS first_order_id FROM (SELECT DISTINCT id, user_id, create_time FROM order_info)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY create_time, id) = 1),
eo AS (
  SELECT o.id, o.province_id, o.order_status, o.user_id, o.final_total_amount, o.benefit_reduce_amount,
    o.original_total_amount, o.feight_fee, o.expire_time, o.create_time, o.operate_time,
    CAST(timezone('UTC', o.create_time) AS DATE) AS create_date, strftime(timezone('UTC', o.create_time), '%H') AS create_hour,
    CASE WHEN f.first_order_id IS NOT NULL THEN '1' ELSE '0' END AS if_first_order,
    p.name AS province_name, p.area_code AS province_area_code, p.iso_code AS province_iso_code,
    p.iso_3166_2 AS province_iso_3166_2, u.age_group AS user_age_group, u.gender_name AS user_gender
  FROM (SELECT DISTINCT * EXCLUDE (arrival_time) FROM order_info) o
  LEFT JOIN firsts f ON f.first_order_id = o.id
  LEFT JOIN (SELECT * FROM base_province WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) p ON p.id = o.province_id
  LEFT JOIN users u ON u.id = o.user_id),
skus AS (
  SELECT k.id, k.spu_id, k.price, k.sku_name, k.tm_id, k.category3_id, k.create_time,
    c.name AS category3_name, s.spu_name, t.tm_name
  FROM (SELECT * FROM sku_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) k
  LEFT JOIN (SELECT * FROM base_category3 WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) c ON c.id = k.category3_id
  LEFT JOIN (SELECT * FROM spu_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) s ON s.id = k.spu_id
  LEFT JOIN (SELECT * FROM base_trademark WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1) t ON t.tm_id = k.tm_id),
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
wide AS (
  SELECT a.order_detail_id, a.order_id, eo.order_status, eo.create_time, eo.user_id, a.sku_id, a.sku_price, a.sku_num, a.sku_name,
    eo.benefit_reduce_amount, eo.original_total_amount, eo.feight_fee, eo.final_total_amount, a.final_detail_amount,
    eo.if_first_order, eo.province_name, eo.province_area_code, eo.user_age_group, eo.user_gender, eo.create_date AS dt,
    k.spu_id, k.tm_id, k.category3_id, k.spu_name, k.tm_name, k.category3_name
  FROM a JOIN eo ON eo.id = a.order_id LEFT JOIN skus k ON k.id = a.sku_id)
SELECT * FROM wide
