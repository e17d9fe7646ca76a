-- uses: apply_address_changes
-- Geocoding texts pending once the edit feed is merged into the addresses.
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
  AND a.address_code NOT IN (SELECT address_code FROM address_coords)
ORDER BY a.address_code
