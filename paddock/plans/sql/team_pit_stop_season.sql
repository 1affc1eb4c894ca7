WITH stops AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1), cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
team AS (SELECT raceId, driverId, min(constructorId) AS constructorId FROM cur
         WHERE constructorId IS NOT NULL GROUP BY raceId, driverId),
k AS (SELECT r.year, t.constructorId, s.milliseconds FROM stops s
      JOIN team t ON s.raceId = t.raceId AND s.driverId = t.driverId
      JOIN races r ON s.raceId = r.raceId WHERE s.milliseconds IS NOT NULL)
SELECT year AS race_year, constructorId AS constructor_id, count(*) AS stops, avg(milliseconds) AS mean_ms,
       CAST(median(milliseconds) AS DOUBLE) AS median_ms, min(milliseconds) AS fastest_ms
FROM k GROUP BY year, constructorId
