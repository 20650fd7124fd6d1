-- Every distinct raw line under its UTC day of arrival.
SELECT CAST(timezone('UTC', arrival_time) AS DATE) AS archive_dt, value AS line
FROM (SELECT DISTINCT msg_offset, arrival_time, value FROM app_log)
