-- One row per distinct change_id with all its columns.
SELECT DISTINCT * FROM address_changes
