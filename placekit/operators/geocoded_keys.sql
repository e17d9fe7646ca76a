-- Distinct address codes that have at least one coordinate row.
SELECT DISTINCT address_code FROM address_coords
