-- uses: positions
-- Pairs of different buildings with positions at most 10 m apart (brute force over all pairs).
SELECT address_a, address_b, min(d) AS distance_m FROM (
  SELECT a.address_code AS address_a, b.address_code AS address_b,
         2 * 6371008.8 * asin(sqrt(least(1,
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
             * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS d
  FROM positions a JOIN positions b ON a.address_code < b.address_code
  WHERE abs(a.latitude - b.latitude) < 0.001
) WHERE d <= 10 GROUP BY 1, 2
