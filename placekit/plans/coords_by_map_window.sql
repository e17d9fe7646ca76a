-- The coordinate rows inside one window of the map.
SELECT address_code, longitude, latitude FROM address_coords
WHERE longitude BETWEEN 44.1 AND 44.2 AND latitude BETWEEN 56.1 AND 56.15
