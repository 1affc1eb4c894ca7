WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId)
SELECT year AS race_year, constructorId AS constructor_id, count(*) AS entries,
       count(*) FILTER (WHERE position IS NULL) AS not_classified,
       count(*) FILTER (WHERE position IS NULL) / count(*) AS rate
FROM kept WHERE constructorId IS NOT NULL GROUP BY year, constructorId
