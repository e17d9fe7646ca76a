-- uses: apply_address_changes, address_catalog_texts
-- Coordinates after geocoding again every building of the district whose text an edit changed.
WITH moved AS (
  SELECT a.address_code,
         concat_ws(',', coalesce(rtrim(c.country_name, ' '), 'None'),
                   coalesce(rtrim(cr.country_region_name, ' '), 'None'),
                   coalesce(rtrim(ar.area_region_name, ' '), 'None'),
                   concat_ws('', t.town_prefix, rtrim(t.town_name, ' ')),
                   concat_ws('', s.street_prefix, ' ', rtrim(s.street_name, ' ')),
                   concat_ws('', CAST(a.house AS VARCHAR), a.house_postfix)) AS query
  FROM apply_address_changes a
  JOIN streets s ON a.street_code = s.street_code
  JOIN towns t ON s.town_code = t.town_code
  JOIN area_regions ar ON t.area_region_code = ar.area_region_code
  JOIN country_regions cr ON t.country_region_code = cr.country_region_code
  JOIN countries c ON t.country_code = c.country_code
  WHERE rtrim(c.country_name, ' ') = 'Россия'
    AND contains(rtrim(cr.country_region_name, ' '), 'Нижегородская')
    AND contains(rtrim(ar.area_region_name, ' '), 'Кстовский')
    AND s.street_name IS NOT NULL AND NOT contains(s.street_name, 'не использовать')
    AND a.address_code IN (SELECT address_code FROM address)
    AND a.address_code IN (SELECT address_code FROM address_coords)
), answered AS (
  SELECT m.address_code, CAST(concat('0x', substr(md5(m.query), 1, 8)) AS BIGINT) AS h
  FROM moved m LEFT JOIN address_catalog_texts o ON o.address_code = m.address_code
  WHERE o.query IS DISTINCT FROM m.query
)
SELECT address_code, longitude, latitude FROM address_coords c
WHERE NOT EXISTS (SELECT 1 FROM answered a WHERE a.address_code = c.address_code AND h % 20 >= 5)
UNION ALL
SELECT address_code, (h % 23040) / 64.0 - 180, (h % 11519) / 64.0 - 90 FROM answered WHERE h % 20 >= 5
