-- uses: valid_edits
-- Geocoded buildings with edits of their location fields.
SELECT e.address_code, count(*) AS edits, max(e.changed_at) AS last_changed_at
FROM valid_edits e JOIN address a ON e.address_code = a.address_code
WHERE e.op IN ('I', 'U')
  AND e.address_code IN (SELECT address_code FROM address_coords)
  AND (e.street_code IS DISTINCT FROM a.street_code OR e.house IS DISTINCT FROM a.house
       OR e.house_postfix IS DISTINCT FROM a.house_postfix)
GROUP BY e.address_code
