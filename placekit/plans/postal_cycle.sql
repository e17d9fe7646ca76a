-- uses: update_postal_codes
-- The address table after one postal cycle.
SELECT * FROM update_postal_codes
