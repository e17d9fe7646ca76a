-- uses: applicable_edits
-- The latest applicable edit of every edited building.
SELECT * FROM applicable_edits
QUALIFY row_number() OVER (PARTITION BY address_code ORDER BY changed_at DESC, change_id DESC) = 1
