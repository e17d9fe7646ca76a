-- uses: positions
-- Positions farther than 50 km from their town's lower-median center.
WITH p AS (
  SELECT p.*, s.town_code FROM positions p
  JOIN address a ON p.address_code = a.address_code
  JOIN streets s ON a.street_code = s.street_code
  WHERE s.town_code IN (SELECT town_code FROM towns)
), c AS (
  SELECT town_code,
         quantile_disc(longitude, 0.5) AS center_longitude,
         quantile_disc(latitude, 0.5) AS center_latitude
  FROM p GROUP BY town_code
)
SELECT * FROM (
  SELECT p.address_code, p.town_code, p.longitude, p.latitude, c.center_longitude, c.center_latitude,
         2 * 6371.0088 * asin(sqrt(least(1,
           pow(sin(radians(c.center_latitude - p.latitude) / 2), 2)
           + cos(radians(p.latitude)) * cos(radians(c.center_latitude))
             * pow(sin(radians(c.center_longitude - p.longitude) / 2), 2)))) AS distance_km
  FROM p JOIN c ON p.town_code = c.town_code
) WHERE distance_km > 50
