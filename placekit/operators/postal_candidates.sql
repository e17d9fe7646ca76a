-- Cleaned postal lookup text of every address with an unknown postal code.
SELECT address_code, ltrim(replace(raw, 'None', ''), ',') AS query
FROM (
  SELECT a.address_code,
         concat_ws(',',
           coalesce(rtrim(c.country_name, ' '), 'None'),
           coalesce(rtrim(cr.country_region_name, ' '), 'None'),
           coalesce(rtrim(ar.area_region_name, ' '), 'None'),
           concat_ws('', rtrim(t.town_prefix, ' '), rtrim(t.town_name, ' ')),
           coalesce(rtrim(s.street_name, ' '), 'None'),
           coalesce(CASE WHEN a.house IS NULL AND a.house_postfix IS NULL THEN NULL
                         ELSE concat_ws('', CAST(a.house AS VARCHAR),
                                        ' корп.' || a.house_postfix) END, 'None')) AS raw
  FROM address a
  JOIN streets s ON a.street_code = s.street_code
  JOIN towns t ON s.town_code = t.town_code
  LEFT JOIN area_regions ar ON t.area_region_code = ar.area_region_code
  LEFT JOIN country_regions cr ON ar.country_region_code = cr.country_region_code
  LEFT JOIN countries c ON t.country_code = c.country_code AND cr.country_code = c.country_code
  WHERE a.post_index IS NULL
)
