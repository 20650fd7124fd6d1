-- Current brand rows.
SELECT tm_id, tm_name FROM (SELECT * FROM base_trademark WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY tm_id ORDER BY seq DESC) = 1)
