-- uses: apply_address_changes
-- What merging the edit feed changes in the address table.
SELECT coalesce(b.address_code, a.address_code) AS address_code,
       CASE WHEN b.address_code IS NULL THEN 'insert' WHEN a.address_code IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.street_code, a.house, a.house_postfix, a.post_index,
       CASE WHEN b.address_code IS NULL OR a.address_code IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN a.street_code IS DISTINCT FROM b.street_code THEN 'street_code' END,
                              CASE WHEN a.house IS DISTINCT FROM b.house THEN 'house' END,
                              CASE WHEN a.house_postfix IS DISTINCT FROM b.house_postfix THEN 'house_postfix' END,
                              CASE WHEN a.post_index IS DISTINCT FROM b.post_index THEN 'post_index' END],
                             lambda c: c IS NOT NULL) END AS changed_columns
FROM address b FULL JOIN apply_address_changes a ON a.address_code = b.address_code
WHERE b.address_code IS NULL OR a.address_code IS NULL
   OR (a.street_code, a.house, a.house_postfix, a.post_index)
      IS DISTINCT FROM (b.street_code, b.house, b.house_postfix, b.post_index)
