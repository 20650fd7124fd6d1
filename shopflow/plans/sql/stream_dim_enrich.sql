-- Each order with the province and buyer versions in effect when it arrived.
WITH o AS (SELECT DISTINCT id, province_id, user_id, arrival_time FROM order_info),
pv AS (
  SELECT o.id, p.name, p.area_code FROM o
  JOIN base_province p ON p.id = o.province_id AND p.op IS DISTINCT FROM 'delete' AND p.op_ts <= o.arrival_time
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY p.seq DESC) = 1),
uv AS (
  SELECT o.id, u.birthday, u.gender FROM o
  JOIN user_info u ON u.id = o.user_id AND u.op IS DISTINCT FROM 'delete' AND u.op_ts <= o.arrival_time
  QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY u.seq DESC) = 1)
SELECT o.id, pv.name AS province_name, pv.area_code AS province_area_code,
  CASE WHEN uv.id IS NULL OR uv.birthday IS NULL THEN NULL
       WHEN floor(date_diff('day', uv.birthday, DATE '${AS_OF}') / 365) < 20 THEN '20岁及以下'
       WHEN floor(date_diff('day', uv.birthday, DATE '${AS_OF}') / 365) > 30 THEN '30岁以上'
       ELSE '21岁到30岁' END AS user_age_group,
  CASE WHEN uv.id IS NULL THEN NULL WHEN uv.gender = 'M' THEN '男' ELSE '女' END AS user_gender
FROM o LEFT JOIN pv ON pv.id = o.id LEFT JOIN uv ON uv.id = o.id
