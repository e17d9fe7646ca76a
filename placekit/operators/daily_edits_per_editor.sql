-- uses: distinct_changes
-- Edits and distinct addresses per editor and UTC day.
SELECT editor, CAST(changed_at AT TIME ZONE 'UTC' AS DATE) AS day,
       count(*) AS edits, count(DISTINCT address_code) AS addresses
FROM distinct_changes GROUP BY ALL
