-- uses: postal_lookup
-- Addresses with the found postal codes written by key.
SELECT a.address_code, a.street_code, a.house, a.house_postfix,
       coalesce(l.post_index, a.post_index) AS post_index
FROM address a LEFT JOIN (SELECT * FROM postal_lookup WHERE status = 'ok') l
  ON a.address_code = l.address_code
