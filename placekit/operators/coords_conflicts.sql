-- Buildings with several distinct positions and the greatest distance in metres between two known ones.
WITH d AS (SELECT DISTINCT address_code, longitude, latitude FROM address_coords),
pairs AS (
  SELECT a.address_code, b.longitude, b.latitude,
         CASE WHEN a.longitude IS DISTINCT FROM b.longitude OR a.latitude IS DISTINCT FROM b.latitude THEN
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2) END AS h
  FROM d a JOIN d b ON a.address_code = b.address_code
)
SELECT address_code, count(DISTINCT (longitude, latitude)) AS positions,
       max(2 * 6371008.8 * asin(sqrt(CASE WHEN isnan(h) THEN NULL WHEN h > 1 THEN 1 ELSE h END))) AS spread_m
FROM pairs
GROUP BY address_code
HAVING count(DISTINCT (longitude, latitude)) >= 2
