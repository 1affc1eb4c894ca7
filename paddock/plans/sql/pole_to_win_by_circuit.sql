WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
pr AS (SELECT circuitId, raceId, bool_or(grid = 1) AS has_pole, bool_or(grid = 1 AND position = 1) AS pole_win
       FROM kept WHERE circuitId IS NOT NULL GROUP BY circuitId, raceId)
SELECT circuitId AS circuit_id, count(*) AS races_with_pole, count(*) FILTER (WHERE pole_win) AS pole_wins,
       count(*) FILTER (WHERE pole_win) / count(*) AS conversion
FROM pr WHERE has_pole GROUP BY circuitId
