-- uses: update_postal_codes
-- The export table after a full cycle: backfilled from the codes the postal step wrote.
SELECT e.row_id, e.address_code, coalesce(e.post_index, a.post_index) AS post_index,
       e.flat, e.account_ref, e.exported_at
FROM address_export e LEFT JOIN update_postal_codes a ON e.address_code = a.address_code
