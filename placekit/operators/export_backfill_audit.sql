-- What the export backfill does to each export row with an empty code.
SELECT e.row_id, e.address_code,
       CASE WHEN a.post_index IS NOT NULL THEN 'filled'
            WHEN a.address_code IS NULL THEN 'no_address'
            ELSE 'address_without_code' END AS outcome,
       a.post_index AS new_post_index
FROM address_export e
LEFT JOIN address a ON e.address_code = a.address_code
WHERE e.post_index IS NULL
