-- Districts selected by the default geocoding scope, with province and country.
SELECT ar.area_region_code,
       rtrim(ar.area_region_name, ' ') AS area_region_name,
       ar.country_region_code,
       rtrim(cr.country_region_name, ' ') AS country_region_name,
       cr.country_code
FROM area_regions ar
JOIN country_regions cr ON ar.country_region_code = cr.country_region_code
JOIN countries c ON cr.country_code = c.country_code
WHERE rtrim(c.country_name, ' ') = 'Россия'
  AND contains(rtrim(cr.country_region_name, ' '), 'Нижегородская')
  AND contains(rtrim(ar.area_region_name, ' '), 'Кстовский')
