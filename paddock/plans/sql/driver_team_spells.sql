WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
cnt AS (SELECT driverId, year, constructorId, count(*) AS n FROM kept
        WHERE driverId IS NOT NULL AND constructorId IS NOT NULL GROUP BY driverId, year, constructorId),
main AS (SELECT driverId, year, constructorId FROM cnt
         QUALIFY row_number() OVER (PARTITION BY driverId, year ORDER BY n DESC, constructorId) = 1),
m2 AS (SELECT *, year - row_number() OVER (PARTITION BY driverId, constructorId ORDER BY year) AS g FROM main)
SELECT driverId AS driver_id, constructorId AS constructor_id, min(year) AS first_year,
       max(year) AS last_year, count(*) AS seasons
FROM m2 GROUP BY driverId, constructorId, g
