WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId)
SELECT raceId AS race_id, resultId AS result_id, year AS race_year, date AS race_date,
       race_name, driverId AS driver_id, constructorId AS constructor_id, points
FROM kept WHERE position = 1
