-- uses: valid_edits
-- Buildings known only from the feed.
SELECT address_code, min(changed_at) AS first_changed_at, max(changed_at) AS last_changed_at,
       count(*) AS edits, arg_max(op, (changed_at, change_id)) AS last_op,
       arg_max(op, (changed_at, change_id)) <> 'D' AS still_exists
FROM valid_edits
WHERE address_code NOT IN (SELECT address_code FROM address)
GROUP BY address_code
