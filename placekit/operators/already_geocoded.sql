-- uses: geocode_scope
-- In-scope addresses that already have coordinates.
SELECT address_code FROM geocode_scope
WHERE address_code IN (SELECT address_code FROM address_coords)
