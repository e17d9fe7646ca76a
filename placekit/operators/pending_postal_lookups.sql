-- uses: postal_candidates
-- Postal candidates whose exact text has not failed before.
SELECT c.address_code, c.query
FROM postal_candidates c
WHERE NOT EXISTS (SELECT 1 FROM postal_misses m
                  WHERE m.address_code = c.address_code AND m.query = c.query)
