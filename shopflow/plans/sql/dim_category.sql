-- Current level-3 category rows.
SELECT id, name, category2_id FROM (SELECT * FROM base_category3 WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
