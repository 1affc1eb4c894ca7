WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId)
SELECT year AS race_year, driverId AS driver_id, count(*) AS finishes, avg(position) AS mean_position,
       stddev_samp(position) AS stddev_position, min(position) AS best_position, max(position) AS worst_position
FROM kept WHERE driverId IS NOT NULL AND position IS NOT NULL
GROUP BY year, driverId HAVING count(*) >= 2
