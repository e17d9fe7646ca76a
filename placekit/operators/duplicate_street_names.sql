-- uses: normalized_street_names
-- Streets of one town sharing a canonical name.
SELECT street_code, town_code, canonical_name,
       min(street_code) OVER (PARTITION BY town_code, canonical_name) AS group_id,
       count(*) OVER (PARTITION BY town_code, canonical_name) AS group_size
FROM normalized_street_names
WHERE town_code IS NOT NULL AND canonical_name IS NOT NULL AND canonical_name <> ''
QUALIFY count(*) OVER (PARTITION BY town_code, canonical_name) >= 2
