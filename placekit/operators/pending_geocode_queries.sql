-- uses: geocode_scope
-- Geocoding text of every in-scope address without coordinates, in key order.
SELECT g.address_code,
       concat_ws(',', coalesce(country_name, 'None'), coalesce(region_name, 'None'),
                 coalesce(area_name, 'None'), coalesce(town_name, 'None'),
                 coalesce(street_name, 'None'), coalesce(house, 'None')) AS query
FROM geocode_scope g
WHERE g.address_code NOT IN (SELECT address_code FROM address_coords)
ORDER BY g.address_code
