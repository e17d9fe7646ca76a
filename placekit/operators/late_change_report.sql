-- Edits that arrived more than a day after they were made.
SELECT change_id, address_code, changed_at, received_at,
       CAST(floor((epoch_us(received_at) - epoch_us(changed_at)) / 1000000) AS BIGINT) AS delay_seconds
FROM (SELECT change_id, any_value(address_code) AS address_code, any_value(changed_at) AS changed_at,
             min(received_at) AS received_at
      FROM address_changes GROUP BY change_id)
WHERE epoch_us(received_at) - epoch_us(changed_at) > 86400000000
