-- uses: distinct_changes
-- Work sessions per editor separated by 30 minutes or more of inactivity.
SELECT editor, min(changed_at) AS session_start, max(changed_at) AS session_end,
       count(*) AS edits, count(DISTINCT address_code) AS addresses
FROM (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(changed_at) - epoch_us(prev) >= 1800000000
                     THEN 1 ELSE 0 END)
              OVER (PARTITION BY editor ORDER BY changed_at, change_id) AS sid
  FROM (SELECT *, lag(changed_at) OVER (PARTITION BY editor ORDER BY changed_at, change_id) AS prev
        FROM distinct_changes WHERE editor IS NOT NULL)
) GROUP BY editor, sid
