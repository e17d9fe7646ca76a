-- Towns whose own province or country key disagrees with the chain through their district.
SELECT * FROM (
  SELECT t.town_code, t.area_region_code, t.country_region_code,
         ar.country_region_code AS chain_region,
         t.country_code, cr.country_code AS chain_country,
         t.country_region_code IS DISTINCT FROM ar.country_region_code AS region_mismatch,
         t.country_code IS DISTINCT FROM cr.country_code AS country_mismatch
  FROM towns t
  JOIN area_regions ar ON t.area_region_code = ar.area_region_code
  LEFT JOIN country_regions cr ON ar.country_region_code = cr.country_region_code
) WHERE region_mismatch OR country_mismatch
