-- uses: distinct_changes
-- Edits per UTC hour of edit time and upper-cased op.
SELECT date_trunc('hour', changed_at) AS window_start, upper(op) AS op, count(*) AS edits
FROM distinct_changes GROUP BY ALL
