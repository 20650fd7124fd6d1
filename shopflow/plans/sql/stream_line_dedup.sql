-- Each order line once, with all its columns.
SELECT DISTINCT id, order_id, sku_id, order_price, sku_num, sku_name, create_time, arrival_time FROM order_detail
