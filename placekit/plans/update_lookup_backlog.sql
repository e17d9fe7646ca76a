-- uses: pending_geocode_queries, pending_postal_lookups
-- Since when each waiting lookup has been waiting; new ones start with the cycle of 2027-01-01.
SELECT step, address_code, coalesce(min(pending_since), TIMESTAMPTZ '2027-01-01 00:00:00+00') AS pending_since
FROM (SELECT 'geocode' AS step, address_code FROM pending_geocode_queries
      UNION SELECT 'postal', address_code FROM pending_postal_lookups)
LEFT JOIN lookup_backlog USING (step, address_code)
GROUP BY step, address_code
