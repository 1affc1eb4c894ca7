WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId)
SELECT CAST(floor(k.year / 10) * 10 AS INT) AS decade, d.nationality,
       sum(CAST(coalesce(k.points, 0) AS DOUBLE)) AS points, count(*) FILTER (WHERE k.position = 1) AS wins,
       count(DISTINCT k.driverId) AS drivers
FROM kept k JOIN drivers d ON d.driverId = k.driverId
GROUP BY 1, 2
