-- Order headers with time parts, first-order flag, province and buyer attributes.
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
  LEFT JOIN users u ON u.id = o.user_id)
SELECT * FROM eo
