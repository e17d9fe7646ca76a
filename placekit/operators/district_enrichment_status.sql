-- Enrichment progress per country, province and district with subtotals.
SELECT t.country_code, t.country_region_code, t.area_region_code,
       count(*) AS addresses,
       count(*) FILTER (WHERE a.address_code IN (SELECT address_code FROM address_coords)) AS geocoded,
       count(a.post_index) AS with_postal
FROM address a
JOIN streets s ON a.street_code = s.street_code
JOIN towns t ON s.town_code = t.town_code
JOIN area_regions ar ON t.area_region_code = ar.area_region_code
JOIN country_regions cr ON t.country_region_code = cr.country_region_code
JOIN countries c ON t.country_code = c.country_code
GROUP BY ROLLUP (t.country_code, t.country_region_code, t.area_region_code)
