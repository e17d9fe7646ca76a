-- Per table: rows read, NULL keys, rows with a repeated key, rows with broken references.
SELECT 'countries' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE country_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE country_code IN (SELECT country_code FROM countries GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE FALSE) AS broken_refs
FROM countries
UNION ALL
SELECT 'country_regions' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE country_region_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE country_region_code IN (SELECT country_region_code FROM country_regions GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries))) AS broken_refs
FROM country_regions
UNION ALL
SELECT 'area_regions' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE area_region_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE area_region_code IN (SELECT area_region_code FROM area_regions GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (country_region_code IS NOT NULL AND country_region_code NOT IN (SELECT country_region_code FROM country_regions))) AS broken_refs
FROM area_regions
UNION ALL
SELECT 'towns' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE town_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE town_code IN (SELECT town_code FROM towns GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (area_region_code IS NOT NULL AND area_region_code NOT IN (SELECT area_region_code FROM area_regions)) OR (country_region_code IS NOT NULL AND country_region_code NOT IN (SELECT country_region_code FROM country_regions)) OR (country_code IS NOT NULL AND country_code NOT IN (SELECT country_code FROM countries))) AS broken_refs
FROM towns
UNION ALL
SELECT 'streets' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE street_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE street_code IN (SELECT street_code FROM streets GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (town_code IS NOT NULL AND town_code NOT IN (SELECT town_code FROM towns))) AS broken_refs
FROM streets
UNION ALL
SELECT 'address' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE address_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE address_code IN (SELECT address_code FROM address GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (street_code IS NOT NULL AND street_code NOT IN (SELECT street_code FROM streets))) AS broken_refs
FROM address
UNION ALL
SELECT 'address_coords' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE address_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE address_code IN (SELECT address_code FROM address_coords GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (address_code IS NOT NULL AND address_code NOT IN (SELECT address_code FROM address))) AS broken_refs
FROM address_coords
UNION ALL
SELECT 'address_export' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE row_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE row_id IN (SELECT row_id FROM address_export GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (address_code IS NOT NULL AND address_code NOT IN (SELECT address_code FROM address))) AS broken_refs
FROM address_export
UNION ALL
SELECT 'postal_misses' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE address_code IS NULL) AS null_keys,
       count(*) FILTER (WHERE address_code IN (SELECT address_code FROM postal_misses GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (address_code IS NOT NULL AND address_code NOT IN (SELECT address_code FROM address))) AS broken_refs
FROM postal_misses
UNION ALL
SELECT 'address_changes' AS table_name, count(*) AS rows,
       count(*) FILTER (WHERE change_id IS NULL) AS null_keys,
       count(*) FILTER (WHERE change_id IN (SELECT change_id FROM address_changes GROUP BY 1 HAVING count(*) > 1)) AS repeated_key_rows,
       count(*) FILTER (WHERE (street_code IS NOT NULL AND street_code NOT IN (SELECT street_code FROM streets))) AS broken_refs
FROM address_changes
