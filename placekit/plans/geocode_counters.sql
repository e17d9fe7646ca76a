-- uses: already_geocoded, geocode_lookup
-- Counters of one geocoding cycle.
SELECT e AS existing, added, not_found, failed, e - not_found AS skipped_as_logged
FROM (SELECT count(*) AS e FROM already_geocoded),
     (SELECT count(*) FILTER (WHERE status = 'ok') AS added,
             count(*) FILTER (WHERE status = 'not_found') AS not_found,
             count(*) FILTER (WHERE status IN ('invalid_key', 'error')) AS failed
      FROM geocode_lookup)
