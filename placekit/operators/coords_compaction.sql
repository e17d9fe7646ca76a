-- Distinct coordinate rows of existing buildings.
SELECT DISTINCT address_code, longitude, latitude FROM address_coords
WHERE address_code IN (SELECT address_code FROM address)
