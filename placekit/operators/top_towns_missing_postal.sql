-- The 20 towns with most addresses lacking a postal code.
SELECT CAST(row_number() OVER (ORDER BY n DESC, town_code) AS INTEGER) AS rank,
       town_code, town_name, n AS missing_postal
FROM (
  SELECT t.town_code, rtrim(t.town_name, ' ') AS town_name, count(*) AS n
  FROM address a JOIN streets s ON a.street_code = s.street_code
  JOIN towns t ON s.town_code = t.town_code
  WHERE a.post_index IS NULL GROUP BY 1, 2
) ORDER BY n DESC, town_code LIMIT 20
