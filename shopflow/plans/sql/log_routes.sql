-- Route and UTC arrival day of every distinct log message.
WITH m AS (SELECT DISTINCT msg_offset, value, arrival_time FROM app_log),
p AS (SELECT msg_offset, arrival_time, CASE WHEN json_valid(value) THEN value::JSON END AS v FROM m)
SELECT msg_offset,
  CASE WHEN coalesce(json_type(v) <> 'OBJECT', true) THEN 'reject'
       WHEN coalesce(json_type(v, '$.start') <> 'NULL', false) THEN 'start'
       ELSE 'event' END AS route,
  CAST(timezone('UTC', arrival_time) AS DATE) AS archive_dt
FROM p
