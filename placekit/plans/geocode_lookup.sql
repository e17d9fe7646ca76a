-- uses: pending_geocode_queries
-- Stand-in geocoder answer for every pending address.
SELECT address_code, query, status,
       CASE WHEN status = 'ok' THEN (h % 23040) / 64.0 - 180 END AS longitude,
       CASE WHEN status = 'ok' THEN (h % 11519) / 64.0 - 90 END AS latitude
FROM (
  SELECT address_code, query, h,
         CASE WHEN h % 20 < 3 THEN 'not_found' WHEN h % 20 = 3 THEN 'invalid_key'
              WHEN h % 20 = 4 THEN 'error' ELSE 'ok' END AS status
  FROM (SELECT address_code, query,
               CAST(concat('0x', substr(md5(query), 1, 8)) AS BIGINT) AS h
        FROM pending_geocode_queries)
)
