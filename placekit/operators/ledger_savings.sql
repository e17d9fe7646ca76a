-- uses: postal_candidates, postal_hierarchy
-- Postal candidates per district, those the miss ledger suppresses, and those left to look up.
SELECT h.area_region_code, count(*) AS candidates,
       count(m.address_code) AS suppressed,
       count(*) - count(m.address_code) AS pending
FROM postal_candidates c
JOIN postal_hierarchy h ON c.address_code = h.address_code
LEFT JOIN postal_misses m ON m.address_code = c.address_code AND m.query = c.query
GROUP BY h.area_region_code
