-- uses: positions
-- Street-mean position for buildings without any coordinate row.
WITH own AS (SELECT address_code, avg(longitude) AS lon, avg(latitude) AS lat FROM positions GROUP BY 1),
st AS (SELECT a.street_code, avg(lon) AS longitude, avg(lat) AS latitude, count(*) AS neighbours
       FROM own JOIN address a ON own.address_code = a.address_code
       WHERE a.street_code IS NOT NULL GROUP BY 1)
SELECT a.address_code, a.street_code, st.longitude, st.latitude, st.neighbours
FROM address a JOIN st ON a.street_code = st.street_code
WHERE a.address_code NOT IN (SELECT address_code FROM address_coords)
