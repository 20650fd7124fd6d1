-- Current users with age group and gender label.
WITH users AS (
  SELECT id, user_level, birthday, gender,
    CASE WHEN birthday IS NULL THEN NULL
         WHEN floor(date_diff('day', birthday, DATE '${AS_OF}') / 365) < 20 THEN '20岁及以下'
         WHEN floor(date_diff('day', birthday, DATE '${AS_OF}') / 365) > 30 THEN '30岁以上'
         ELSE '21岁到30岁' END AS age_group,
    CASE WHEN gender = 'M' THEN '男' ELSE '女' END AS gender_name
  FROM (SELECT * FROM user_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1))
SELECT * FROM users
