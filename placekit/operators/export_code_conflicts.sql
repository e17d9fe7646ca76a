-- Export rows whose code differs from the code now known for their building.
SELECT e.row_id, e.address_code, e.post_index AS export_post_index,
       a.post_index AS address_post_index
FROM address_export e
JOIN address a ON e.address_code = a.address_code
WHERE e.post_index IS NOT NULL AND e.post_index <> ''
  AND a.post_index IS NOT NULL AND a.post_index <> ''
  AND e.post_index <> a.post_index
