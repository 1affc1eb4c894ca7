WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
e AS (SELECT year, raceId, constructorId, driverId, min(positionOrder) AS po FROM kept
      WHERE driverId IS NOT NULL AND constructorId IS NOT NULL GROUP BY year, raceId, constructorId, driverId)
SELECT a.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS races, count(*) FILTER (WHERE a.po < b.po) AS a_ahead, count(*) FILTER (WHERE b.po < a.po) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
