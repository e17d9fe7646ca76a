-- Edits that cannot be applied, with the first failing check.
SELECT * FROM (
  SELECT DISTINCT change_id, address_code, op,
         CASE WHEN upper(op) NOT IN ('I', 'U', 'D') THEN 'unknown_op'
              WHEN upper(op) IN ('I', 'U') AND street_code IS NULL THEN 'missing_street'
              WHEN epoch_us(received_at) - epoch_us(changed_at) > 86400000000 THEN 'late'
         END AS reason
  FROM address_changes
) WHERE reason IS NOT NULL
