-- uses: valid_edits
-- Valid edits without inserts and updates that name no street, a building block of other checks.
SELECT * FROM valid_edits WHERE op = 'D' OR street_code IS NOT NULL
