-- Canonical matching name and retired flag of every street.
SELECT street_code, town_code,
       trim(regexp_replace(replace(replace(replace(lower(street_name), 'ё', 'е'),
            '(не использовать)', ''), 'не использовать', ''), '[\s\x{00A0}]+', ' ', 'g')) AS canonical_name,
       contains(lower(street_name), 'не использовать') AS is_retired
FROM streets
