-- Addresses failing at least one field check, with every failing check in order.
SELECT * FROM (
  SELECT a.address_code, a.street_code, a.house, a.post_index,
         list_filter([
           CASE WHEN s.street_code IS NULL THEN 'no_street' END,
           CASE WHEN a.house IS NULL THEN 'no_house' END,
           CASE WHEN a.house < 1 OR a.house > 9998 THEN 'house_range' END,
           CASE WHEN a.post_index = '' THEN 'postal_empty' END,
           CASE WHEN a.post_index IS NOT NULL AND a.post_index <> ''
                 AND NOT regexp_full_match(a.post_index, '[0-9]{6}') THEN 'postal_format' END
         ], lambda x: x IS NOT NULL) AS problems
  FROM address a LEFT JOIN streets s ON a.street_code = s.street_code
) WHERE len(problems) > 0
