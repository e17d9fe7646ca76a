-- Addresses of the default district whose street is retired or unnamed.
SELECT a.address_code, a.street_code,
       CASE WHEN s.street_name IS NULL THEN 'unnamed' ELSE 'retired' END AS reason
FROM address a
JOIN streets s ON a.street_code = s.street_code
JOIN towns t ON s.town_code = t.town_code
JOIN area_regions ar ON t.area_region_code = ar.area_region_code
JOIN country_regions cr ON t.country_region_code = cr.country_region_code
JOIN countries c ON t.country_code = c.country_code
WHERE rtrim(c.country_name, ' ') = 'Россия'
  AND contains(rtrim(cr.country_region_name, ' '), 'Нижегородская')
  AND contains(rtrim(ar.area_region_name, ' '), 'Кстовский')
  AND (s.street_name IS NULL OR contains(s.street_name, 'не использовать'))
