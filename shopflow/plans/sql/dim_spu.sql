-- Current product rows.
SELECT id, spu_name FROM (SELECT * FROM spu_info WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
