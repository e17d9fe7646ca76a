-- uses: pending_geocode_queries, pending_postal_lookups
-- Distinct lookup texts in the order in which they are asked, 500 a day.
WITH pending AS (
  SELECT 'geocode' AS step, address_code, query FROM pending_geocode_queries
  UNION ALL
  SELECT 'postal', address_code, query FROM pending_postal_lookups
), calls AS (
  SELECT p.step, p.query, min(b.pending_since) AS pending_since, min(p.address_code) AS first_address
  FROM pending p LEFT JOIN lookup_backlog b ON b.step = p.step AND b.address_code = p.address_code
  GROUP BY p.step, p.query
), placed AS (
  SELECT *, row_number() OVER (ORDER BY pending_since NULLS LAST, step, first_address) AS position FROM calls
)
SELECT step, query, pending_since, position, (position - 1) // 500 + 1 AS batch FROM placed
