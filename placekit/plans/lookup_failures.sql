-- uses: geocode_lookup, postal_lookup
-- Lookups of one cycle that failed for a reason other than not found.
SELECT 'geocode' AS step, address_code, query, status FROM geocode_lookup
WHERE status IN ('invalid_key', 'error')
UNION ALL
SELECT 'postal', address_code, query, status FROM postal_lookup
WHERE status IN ('invalid_key', 'error')
