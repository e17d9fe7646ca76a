-- uses: postal_lookup
-- Counters of one postal cycle.
SELECT count(*) AS pending,
       count(*) FILTER (WHERE status = 'ok') AS found,
       count(*) FILTER (WHERE status = 'not_found') AS not_found,
       count(*) FILTER (WHERE status IN ('invalid_key', 'error')) AS failed,
       count(*) FILTER (WHERE status = 'ok'
                        AND address_code IN (SELECT address_code FROM address)) AS updated
FROM postal_lookup
