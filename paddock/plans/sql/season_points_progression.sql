WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
pr AS (SELECT year, raceId, date, driverId, sum(CAST(coalesce(points, 0) AS DOUBLE)) AS race_points
       FROM kept WHERE driverId IS NOT NULL GROUP BY year, raceId, date, driverId)
SELECT year AS race_year, raceId AS race_id, date AS race_date, driverId AS driver_id, race_points,
       sum(race_points) OVER w AS cumulative_points, count(*) OVER w AS races_so_far
FROM pr WINDOW w AS (PARTITION BY year, driverId ORDER BY date ASC NULLS LAST, raceId
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
