-- uses: applicable_edits
-- What changes in the merged addresses without the bulk import of June 2026.
WITH latest AS (
  SELECT e.*, false AS kept FROM applicable_edits e
  UNION ALL
  SELECT e.*, true FROM applicable_edits e WHERE change_id NOT IN (
    SELECT change_id FROM address_changes WHERE editor = 'bulk_import'
      AND changed_at >= TIMESTAMPTZ '2026-06-01 00:00:00+00' AND changed_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
),
decided AS (
  SELECT * FROM latest QUALIFY row_number() OVER (PARTITION BY kept, address_code ORDER BY changed_at DESC, change_id DESC) = 1
),
merged AS (
  SELECT kept, address_code, street_code, house, house_postfix, post_index FROM decided WHERE op <> 'D'
  UNION ALL
  SELECT kept, address_code, street_code, house, house_postfix, post_index FROM address, (VALUES (true), (false)) AS k(kept)
  WHERE (kept, address_code) NOT IN (SELECT (kept, address_code) FROM decided)
),
b AS (SELECT * FROM merged WHERE NOT kept),
a AS (SELECT * FROM merged WHERE kept)
SELECT coalesce(b.address_code, a.address_code) AS address_code,
       CASE WHEN b.address_code IS NULL THEN 'insert' WHEN a.address_code IS NULL THEN 'delete' ELSE 'update' END AS change,
       a.street_code, a.house, a.house_postfix, a.post_index,
       CASE WHEN b.address_code IS NULL OR a.address_code IS NULL THEN CAST([] AS VARCHAR[])
            ELSE list_filter([CASE WHEN a.street_code IS DISTINCT FROM b.street_code THEN 'street_code' END,
                              CASE WHEN a.house IS DISTINCT FROM b.house THEN 'house' END,
                              CASE WHEN a.house_postfix IS DISTINCT FROM b.house_postfix THEN 'house_postfix' END,
                              CASE WHEN a.post_index IS DISTINCT FROM b.post_index THEN 'post_index' END],
                             lambda c: c IS NOT NULL) END AS changed_columns
FROM b FULL JOIN a ON a.address_code = b.address_code
WHERE b.address_code IS NULL OR a.address_code IS NULL
   OR (a.street_code, a.house, a.house_postfix, a.post_index)
      IS DISTINCT FROM (b.street_code, b.house, b.house_postfix, b.post_index)
