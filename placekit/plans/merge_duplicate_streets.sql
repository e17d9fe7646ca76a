-- uses: normalized_street_names
-- Addresses with the surviving code of streets that their town holds more than once.
WITH survivors AS (
  SELECT street_code, first_value(street_code) OVER (
    PARTITION BY n.town_code, canonical_name, trim(coalesce(street_prefix, ''), ' ') ORDER BY is_retired, street_code) AS survivor
  FROM normalized_street_names n JOIN streets s USING (street_code)
  WHERE n.town_code IS NOT NULL AND canonical_name <> ''
)
SELECT address_code, coalesce(survivor, a.street_code) AS street_code, house, house_postfix, post_index
FROM address a LEFT JOIN survivors s ON a.street_code = s.street_code
