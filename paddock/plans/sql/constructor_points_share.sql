WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
t AS (SELECT year, constructorId, sum(CAST(coalesce(points, 0) AS DOUBLE)) AS team_points
      FROM kept WHERE constructorId IS NOT NULL GROUP BY year, constructorId),
s AS (SELECT year, sum(team_points) AS season_points FROM t GROUP BY year)
SELECT t.year AS race_year, constructorId AS constructor_id, team_points, season_points,
       CASE WHEN season_points <> 0 THEN team_points / season_points END AS share
FROM t JOIN s ON t.year IS NOT DISTINCT FROM s.year
