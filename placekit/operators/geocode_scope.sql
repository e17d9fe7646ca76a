-- Addresses of the default district with their six formatted geocoding parts.
SELECT a.address_code,
       rtrim(c.country_name, ' ') AS country_name,
       rtrim(cr.country_region_name, ' ') AS region_name,
       rtrim(ar.area_region_name, ' ') AS area_name,
       concat_ws('', t.town_prefix, rtrim(t.town_name, ' ')) AS town_name,
       concat_ws('', s.street_prefix, ' ', rtrim(s.street_name, ' ')) AS street_name,
       concat_ws('', CAST(a.house AS VARCHAR), a.house_postfix) AS house
FROM address a
JOIN streets s ON a.street_code = s.street_code
JOIN towns t ON s.town_code = t.town_code
JOIN area_regions ar ON t.area_region_code = ar.area_region_code
JOIN country_regions cr ON t.country_region_code = cr.country_region_code
JOIN countries c ON t.country_code = c.country_code
WHERE rtrim(c.country_name, ' ') = 'Россия'
  AND contains(rtrim(cr.country_region_name, ' '), 'Нижегородская')
  AND contains(rtrim(ar.area_region_name, ' '), 'Кстовский')
  AND s.street_name IS NOT NULL
  AND NOT contains(s.street_name, 'не использовать')
