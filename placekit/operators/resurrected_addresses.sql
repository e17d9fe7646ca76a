-- uses: valid_edits
-- Buildings deleted and later inserted or updated again.
SELECT d.address_code, count(*) AS resurrections, max(d.changed_at) AS last_deleted_at
FROM valid_edits d
WHERE d.op = 'D' AND EXISTS (
  SELECT 1 FROM valid_edits r
  WHERE r.address_code = d.address_code AND r.op IN ('I', 'U')
    AND (r.changed_at > d.changed_at OR (r.changed_at = d.changed_at AND r.change_id > d.change_id)))
GROUP BY d.address_code
