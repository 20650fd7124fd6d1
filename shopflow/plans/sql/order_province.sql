-- Each order with its current province attributes.
WITH o AS (SELECT DISTINCT id, province_id FROM order_info)
SELECT o.id, o.province_id, p.name AS province_name, p.area_code AS province_area_code,
  p.iso_code AS province_iso_code, p.iso_3166_2 AS province_iso_3166_2
FROM o LEFT JOIN (SELECT * FROM base_province WHERE op IS DISTINCT FROM 'delete' QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1) p ON p.id = o.province_id
