WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
lc AS (SELECT circuitId, name, country FROM circuits
       QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1),
h AS (SELECT circuitId, count(*) AS races, min(year) AS first_year, max(year) AS last_year FROM races GROUP BY circuitId),
w AS (SELECT circuitId, count(DISTINCT driverId) AS distinct_winners FROM kept WHERE position = 1 GROUP BY circuitId)
SELECT lc.circuitId AS circuit_id, lc.name, lc.country, coalesce(h.races, 0) AS races, h.first_year, h.last_year,
       coalesce(w.distinct_winners, 0) AS distinct_winners
FROM lc LEFT JOIN h ON lc.circuitId = h.circuitId LEFT JOIN w ON lc.circuitId = w.circuitId
