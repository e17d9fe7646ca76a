-- uses: address_catalog_texts
-- Missed lookup texts and catalogue texts that share at least nine tenths of their words, from all pairs.
WITH catalog AS (
  SELECT query AS catalog_query, min(address_code) AS address_code FROM address_catalog_texts WHERE query IS NOT NULL GROUP BY query
),
missed AS (SELECT query FROM postal_misses UNION SELECT query FROM geocode_misses),
catalog_words AS (
  SELECT *, list_distinct(list_transform(regexp_extract_all(catalog_query, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words FROM catalog
),
missed_words AS (
  SELECT *, list_distinct(list_transform(regexp_extract_all(query, '[\p{L}\p{Nd}]+'), lambda w: lower(w))) AS words FROM missed
),
shared AS (
  SELECT query, catalog_query, count(*) AS n
  FROM (SELECT query, unnest(words) AS word FROM missed_words) JOIN (SELECT catalog_query, unnest(words) AS word FROM catalog_words) USING (word)
  GROUP BY ALL
)
SELECT query, catalog_query, address_code, n / (len(m.words) + len(c.words) - n) AS similarity
FROM shared JOIN missed_words m USING (query) JOIN catalog_words c USING (catalog_query)
WHERE n / (len(m.words) + len(c.words) - n) >= 0.9
