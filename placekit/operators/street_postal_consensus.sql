-- Single most common valid code per street, proposed to its addresses without a code.
WITH c AS (
  SELECT street_code, post_index, count(*) AS n FROM address
  WHERE street_code IS NOT NULL AND regexp_full_match(post_index, '[0-9]{6}')
  GROUP BY 1, 2
), s AS (
  SELECT street_code, max(n) AS support, sum(n) AS street_known FROM c GROUP BY 1
), w AS (
  SELECT c.street_code, any_value(c.post_index) AS code, s.support, s.street_known
  FROM c JOIN s ON c.street_code = s.street_code AND c.n = s.support
  GROUP BY c.street_code, s.support, s.street_known HAVING count(*) = 1
)
SELECT a.address_code, a.street_code, w.code AS proposed_post_index, w.support,
       CAST(w.street_known AS BIGINT) AS street_known
FROM address a JOIN w ON a.street_code = w.street_code
WHERE a.post_index IS NULL
