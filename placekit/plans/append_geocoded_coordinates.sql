-- uses: geocode_lookup
-- The coordinate table with this cycle's successful answers appended.
SELECT address_code, longitude, latitude FROM address_coords
UNION ALL
SELECT address_code, longitude, latitude FROM geocode_lookup
WHERE status = 'ok' AND address_code NOT IN (SELECT address_code FROM address_coords)
