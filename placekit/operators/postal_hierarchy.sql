-- Lenient resolution of each address with a living street and town.
SELECT a.address_code, a.street_code, s.town_code,
       ar.area_region_code, cr.country_region_code, c.country_code
FROM address a
JOIN streets s ON a.street_code = s.street_code
JOIN towns t ON s.town_code = t.town_code
LEFT JOIN area_regions ar ON t.area_region_code = ar.area_region_code
LEFT JOIN country_regions cr ON ar.country_region_code = cr.country_region_code
LEFT JOIN countries c ON t.country_code = c.country_code AND cr.country_code = c.country_code
