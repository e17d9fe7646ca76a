-- uses: valid_edits
-- Pairs of different valid edits of one building with the same edit time.
SELECT a.change_id AS change_a, b.change_id AS change_b, a.address_code, a.changed_at,
       b.change_id AS winner
FROM valid_edits a JOIN valid_edits b
  ON a.address_code = b.address_code AND a.changed_at = b.changed_at AND a.change_id < b.change_id
WHERE a.op IS DISTINCT FROM b.op OR a.street_code IS DISTINCT FROM b.street_code
   OR a.house IS DISTINCT FROM b.house OR a.house_postfix IS DISTINCT FROM b.house_postfix
   OR a.post_index IS DISTINCT FROM b.post_index
