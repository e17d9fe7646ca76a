-- uses: pending_geocode_queries, pending_postal_lookups
-- Distinct texts per lookup step and how many addresses share each.
SELECT step, query, count(*) AS addresses FROM (
  SELECT 'geocode' AS step, query FROM pending_geocode_queries
  UNION ALL
  SELECT 'postal', query FROM pending_postal_lookups
) GROUP BY step, query
