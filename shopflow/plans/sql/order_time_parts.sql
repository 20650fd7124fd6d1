-- Creation day and hour of every order.
SELECT DISTINCT id, CAST(timezone('UTC', create_time) AS DATE) AS create_date, strftime(timezone('UTC', create_time), '%H') AS create_hour
FROM order_info
