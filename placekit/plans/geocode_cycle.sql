-- uses: append_geocoded_coordinates
-- The coordinate table after one geocoding cycle.
SELECT * FROM append_geocoded_coordinates
