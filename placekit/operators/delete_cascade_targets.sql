-- uses: valid_edits
-- Dependent rows of buildings whose latest edit deletes them.
WITH gone AS (
  SELECT address_code FROM valid_edits GROUP BY address_code HAVING arg_max(op, (changed_at, change_id)) = 'D'
)
SELECT address_code, 'coords' AS source, CAST(NULL AS BIGINT) AS ref, longitude, latitude
FROM (SELECT DISTINCT address_code, longitude, latitude FROM address_coords)
WHERE address_code IN (SELECT address_code FROM gone)
UNION ALL
SELECT address_code, 'export', row_id, NULL, NULL FROM address_export
WHERE address_code IN (SELECT address_code FROM gone)
UNION ALL
SELECT address_code, 'ledger', NULL, NULL, NULL FROM postal_misses
WHERE address_code IN (SELECT address_code FROM gone)
