-- uses: positions
-- The five nearest buildings with a postal code for each geocoded one without, from all pairs.
WITH located AS (
  SELECT p.*, a.post_index
  FROM positions p JOIN address a USING (address_code)
  WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
),
pairs AS (
  SELECT a.address_code, b.address_code AS neighbour_code, b.post_index, min(2 * 6371008.8 * asin(sqrt(least(1,
    power(sin((radians(b.latitude) - radians(a.latitude)) / 2), 2)
    + cos(radians(a.latitude)) * cos(radians(b.latitude)) * power(sin((radians(b.longitude) - radians(a.longitude)) / 2), 2)
  )))) AS distance_m
  FROM located a JOIN located b ON a.post_index IS NULL AND regexp_full_match(b.post_index, '[0-9]{6}')
  GROUP BY ALL
)
SELECT address_code, CAST(row_number() OVER (PARTITION BY address_code ORDER BY round(distance_m, 6), neighbour_code) AS INT) AS rank,
       neighbour_code, distance_m, post_index
FROM pairs QUALIFY rank <= 5
