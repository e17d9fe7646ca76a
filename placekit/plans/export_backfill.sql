-- The export table with empty codes filled from the addresses' known codes.
SELECT e.row_id, e.address_code, coalesce(e.post_index, a.post_index) AS post_index,
       e.flat, e.account_ref, e.exported_at
FROM address_export e LEFT JOIN address a ON e.address_code = a.address_code
