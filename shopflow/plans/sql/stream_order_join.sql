-- Lines whose create_time is within 100 seconds of their header's, both ends included.
WITH h AS (SELECT DISTINCT id, create_time FROM order_info),
l AS (SELECT DISTINCT id, order_id, create_time FROM order_detail)
SELECT l.id AS order_detail_id, l.order_id, h.create_time AS header_time, l.create_time AS line_time
FROM l JOIN h ON l.order_id = h.id
WHERE l.create_time BETWEEN h.create_time - INTERVAL 100 SECOND AND h.create_time + INTERVAL 100 SECOND
