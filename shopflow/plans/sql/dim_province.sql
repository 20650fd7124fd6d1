-- Current province rows.
SELECT id, name, area_code, iso_code, iso_3166_2 FROM (SELECT * FROM base_province WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1)
