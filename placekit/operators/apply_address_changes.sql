-- uses: latest_edits
-- The address table with the edit feed merged in.
SELECT address_code, street_code, house, house_postfix, post_index FROM address
WHERE address_code NOT IN (SELECT address_code FROM latest_edits)
UNION ALL
SELECT address_code, street_code, house, house_postfix, post_index FROM latest_edits
WHERE op <> 'D'
