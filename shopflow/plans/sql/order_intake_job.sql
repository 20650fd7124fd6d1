-- Orders by day of arrival, with the first-order flag and the attributes known at the end of that day.
WITH o AS (
  SELECT id, user_id, province_id, create_time, CAST(timezone('UTC', min(arrival_time)) AS DATE) AS intake_date
  FROM order_info GROUP BY id, user_id, province_id, create_time),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY intake_date, create_time, id) AS place FROM o),
d AS (SELECT DISTINCT intake_date FROM o),
p AS (
  SELECT d.intake_date, p.id, p.name FROM d JOIN base_province p ON p.op IS DISTINCT FROM 'delete' AND timezone('UTC', p.op_ts) < d.intake_date + 1
  QUALIFY row_number() OVER (PARTITION BY d.intake_date, p.id ORDER BY p.seq DESC) = 1),
u AS (
  SELECT d.intake_date, u.id, u.birthday, u.gender FROM d JOIN user_info u ON u.op IS DISTINCT FROM 'delete' AND timezone('UTC', u.op_ts) < d.intake_date + 1
  QUALIFY row_number() OVER (PARTITION BY d.intake_date, u.id ORDER BY u.seq DESC) = 1)
SELECT f.id, f.user_id, f.create_time, f.intake_date, CASE WHEN f.place = 1 THEN '1' ELSE '0' END AS if_first_order, p.name AS province_name,
  CASE WHEN u.birthday IS NULL THEN NULL
       WHEN floor(date_diff('day', u.birthday, f.intake_date) / 365) < 20 THEN '20岁及以下'
       WHEN floor(date_diff('day', u.birthday, f.intake_date) / 365) > 30 THEN '30岁以上'
       ELSE '21岁到30岁' END AS user_age_group,
  CASE WHEN u.id IS NULL THEN NULL WHEN u.gender = 'M' THEN '男' ELSE '女' END AS user_gender
FROM f LEFT JOIN p ON p.intake_date = f.intake_date AND p.id = f.province_id LEFT JOIN u ON u.intake_date = f.intake_date AND u.id = f.user_id
