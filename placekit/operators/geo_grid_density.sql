-- uses: positions
-- Buildings and positions per 0.01-degree cell.
SELECT CAST(floor(longitude * 100) AS BIGINT) AS cell_x, CAST(floor(latitude * 100) AS BIGINT) AS cell_y,
       count(DISTINCT address_code) AS buildings, count(*) AS positions
FROM positions GROUP BY 1, 2
