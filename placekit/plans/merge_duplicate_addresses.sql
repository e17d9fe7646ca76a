-- uses: address_duplicate_groups
-- The addresses after merging each group of duplicates into its smallest code.
SELECT a.address_code, a.street_code, a.house, a.house_postfix,
       coalesce(a.post_index,
                (SELECT arg_min(o.post_index, o.address_code)
                 FROM address o JOIN address_duplicate_groups og ON og.address_code = o.address_code
                 WHERE og.group_id = a.address_code AND o.post_index IS NOT NULL)) AS post_index,
       coalesce(g.group_size - 1, 0) AS merged
FROM address a LEFT JOIN address_duplicate_groups g ON g.address_code = a.address_code
WHERE g.group_id IS NULL OR g.group_id = a.address_code
