-- uses: distinct_changes
-- Edits and addresses in one-hour windows sliding every 15 minutes.
SELECT window_start, count(*) AS edits, count(DISTINCT address_code) AS addresses
FROM (
  SELECT address_code,
         make_timestamp(CAST((floor(epoch_us(changed_at) / 900000000) - k) * 900000000 AS BIGINT)) AS window_start
  FROM distinct_changes, range(0, 4) t(k)
) GROUP BY window_start
