-- uses: applicable_edits
-- One version per valid edit with its validity interval.
SELECT address_code, change_id, changed_at AS valid_from,
       lead(changed_at) OVER (PARTITION BY address_code ORDER BY changed_at, change_id) AS valid_to,
       op = 'D' AS is_deleted,
       CASE WHEN op <> 'D' THEN street_code END AS street_code,
       CASE WHEN op <> 'D' THEN house END AS house,
       CASE WHEN op <> 'D' THEN house_postfix END AS house_postfix,
       CASE WHEN op <> 'D' THEN post_index END AS post_index
FROM applicable_edits
