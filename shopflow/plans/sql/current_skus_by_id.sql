-- Current SKU rows for the listed ids.
SELECT id, spu_id, price, sku_name, tm_id, category3_id, create_time FROM (SELECT * FROM sku_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) WHERE id IN (${SKU_KEY_LIST})
