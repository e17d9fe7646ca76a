-- Geocoding text of every address with a complete strict hierarchy.
SELECT a.address_code, t.area_region_code,
       concat_ws(',',
         coalesce(rtrim(c.country_name, ' '), 'None'),
         coalesce(rtrim(cr.country_region_name, ' '), 'None'),
         coalesce(rtrim(ar.area_region_name, ' '), 'None'),
         concat_ws('', t.town_prefix, rtrim(t.town_name, ' ')),
         concat_ws('', s.street_prefix, ' ', rtrim(s.street_name, ' ')),
         concat_ws('', CAST(a.house AS VARCHAR), a.house_postfix)) AS query
FROM address a
JOIN streets s ON a.street_code = s.street_code
JOIN towns t ON s.town_code = t.town_code
JOIN area_regions ar ON t.area_region_code = ar.area_region_code
JOIN country_regions cr ON t.country_region_code = cr.country_region_code
JOIN countries c ON t.country_code = c.country_code
