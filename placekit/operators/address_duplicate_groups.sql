-- Addresses in groups of two or more linked by building key or identical position (closure by recursion).
WITH RECURSIVE keyed AS (
  SELECT address_code, 'b' AS kind, street_code, house,
         coalesce(upper(trim(house_postfix, ' ')), '') AS postfix,
         CAST(NULL AS DOUBLE) AS lon, CAST(NULL AS DOUBLE) AS lat
  FROM address WHERE street_code IS NOT NULL AND house IS NOT NULL
  UNION
  SELECT c.address_code, 'p', NULL, NULL, NULL, c.longitude, c.latitude
  FROM address_coords c
  WHERE c.longitude IS NOT NULL AND c.latitude IS NOT NULL
    AND c.address_code IN (SELECT address_code FROM address)
), links AS (
  SELECT DISTINCT a.address_code AS x, b.address_code AS y
  FROM keyed a JOIN keyed b
    ON a.kind = b.kind AND a.street_code IS NOT DISTINCT FROM b.street_code
   AND a.house IS NOT DISTINCT FROM b.house AND a.postfix IS NOT DISTINCT FROM b.postfix
   AND a.lon IS NOT DISTINCT FROM b.lon AND a.lat IS NOT DISTINCT FROM b.lat
  WHERE a.address_code <> b.address_code
), reach(x, y) AS (
  SELECT x, y FROM links
  UNION
  SELECT r.x, l.y FROM reach r JOIN links l ON r.y = l.x
), comp AS (
  SELECT x AS address_code, least(x, min(y)) AS group_id FROM reach GROUP BY x
)
SELECT address_code, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM comp
