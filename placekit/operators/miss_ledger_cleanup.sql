-- uses: postal_candidates
-- Ledger entries that no longer serve a purpose, with the first reason that applies.
SELECT * FROM (
  SELECT m.address_code,
         CASE WHEN a.address_code IS NULL THEN 'gone'
              WHEN a.post_index IS NOT NULL THEN 'has_code'
              WHEN c.address_code IS NOT NULL AND c.query <> m.query THEN 'text_changed'
              WHEN c.address_code IS NULL THEN 'no_text' END AS reason
  FROM postal_misses m
  LEFT JOIN address a ON m.address_code = a.address_code
  LEFT JOIN postal_candidates c ON m.address_code = c.address_code
) WHERE reason IS NOT NULL
