-- uses: applicable_edits
-- State of every edited building at 2026-07-01 00:00 UTC.
SELECT address_code, street_code, house, house_postfix, post_index FROM (
  SELECT * FROM applicable_edits WHERE changed_at <= TIMESTAMPTZ '2026-07-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY address_code ORDER BY changed_at DESC, change_id DESC) = 1
) WHERE op <> 'D'
