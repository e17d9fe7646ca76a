-- Distinct finite positions of existing buildings, a building block of the geo checks.
SELECT DISTINCT c.address_code, c.longitude, c.latitude FROM address_coords c
WHERE c.longitude IS NOT NULL AND c.latitude IS NOT NULL
  AND NOT isnan(c.longitude) AND NOT isnan(c.latitude)
  AND c.address_code IN (SELECT address_code FROM address)
