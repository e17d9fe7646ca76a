-- uses: postal_lookup
-- The ledger with this cycle's misses recorded.
SELECT address_code, query FROM postal_misses
WHERE address_code NOT IN (SELECT address_code FROM postal_lookup WHERE status = 'not_found')
UNION ALL
SELECT address_code, query FROM postal_lookup WHERE status = 'not_found'
