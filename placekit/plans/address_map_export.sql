-- uses: address_catalog_texts
-- Every valid position of an existing building, with the building's address text.
SELECT DISTINCT c.address_code, c.longitude, c.latitude, t.query AS full_address, a.post_index
FROM address_coords c JOIN address a ON a.address_code = c.address_code
LEFT JOIN address_catalog_texts t ON t.address_code = c.address_code
WHERE c.longitude BETWEEN -180 AND 180 AND c.latitude BETWEEN -90 AND 90
