-- Missing parent keys referenced in the registry, with how many rows point to each.
SELECT 'country_regions.country_code' AS ref_column, country_code AS missing_value, count(*) AS rows
FROM country_regions WHERE country_code NOT IN (SELECT country_code FROM countries) GROUP BY 2
UNION ALL SELECT 'area_regions.country_region_code', country_region_code, count(*) FROM area_regions
WHERE country_region_code NOT IN (SELECT country_region_code FROM country_regions) GROUP BY 2
UNION ALL SELECT 'towns.area_region_code', area_region_code, count(*) FROM towns
WHERE area_region_code NOT IN (SELECT area_region_code FROM area_regions) GROUP BY 2
UNION ALL SELECT 'towns.country_region_code', country_region_code, count(*) FROM towns
WHERE country_region_code NOT IN (SELECT country_region_code FROM country_regions) GROUP BY 2
UNION ALL SELECT 'towns.country_code', country_code, count(*) FROM towns
WHERE country_code NOT IN (SELECT country_code FROM countries) GROUP BY 2
UNION ALL SELECT 'streets.town_code', town_code, count(*) FROM streets
WHERE town_code NOT IN (SELECT town_code FROM towns) GROUP BY 2
UNION ALL SELECT 'address.street_code', street_code, count(*) FROM address
WHERE street_code NOT IN (SELECT street_code FROM streets) GROUP BY 2
UNION ALL SELECT 'address_coords.address_code', address_code, count(*) FROM address_coords
WHERE address_code NOT IN (SELECT address_code FROM address) GROUP BY 2
UNION ALL SELECT 'address_export.address_code', address_code, count(*) FROM address_export
WHERE address_code NOT IN (SELECT address_code FROM address) GROUP BY 2
UNION ALL SELECT 'postal_misses.address_code', address_code, count(*) FROM postal_misses
WHERE address_code NOT IN (SELECT address_code FROM address) GROUP BY 2
UNION ALL SELECT 'address_changes.street_code', street_code, count(*) FROM address_changes
WHERE street_code NOT IN (SELECT street_code FROM streets) GROUP BY 2
