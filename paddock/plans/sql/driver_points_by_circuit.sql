WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId)
SELECT driverId AS driver_id, circuitId AS circuit_id, count(DISTINCT raceId) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins, sum(CAST(coalesce(points, 0) AS DOUBLE)) AS points,
       min(position) AS best_position
FROM kept WHERE circuitId IS NOT NULL AND driverId IS NOT NULL GROUP BY driverId, circuitId
