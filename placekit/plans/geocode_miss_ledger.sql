-- uses: geocode_lookup
-- The geocoding ledger after a cycle that asks for no known miss.
SELECT address_code, query, 'new' AS outcome FROM geocode_lookup g
WHERE status = 'not_found'
  AND NOT EXISTS (SELECT 1 FROM geocode_misses m WHERE m.address_code = g.address_code AND m.query = g.query)
UNION ALL
SELECT address_code, query,
       CASE WHEN EXISTS (SELECT 1 FROM geocode_lookup g WHERE g.address_code = m.address_code AND g.query = m.query)
            THEN 'skipped' ELSE 'kept' END
FROM geocode_misses m
WHERE NOT EXISTS (SELECT 1 FROM geocode_lookup g
                  WHERE g.address_code = m.address_code AND g.query <> m.query AND g.status = 'not_found')
