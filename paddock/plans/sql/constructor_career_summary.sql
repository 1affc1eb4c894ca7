WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
s AS (SELECT constructorId, count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins,
             count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
             sum(CAST(coalesce(points, 0) AS DOUBLE)) AS points, count(DISTINCT year) AS seasons,
             min(year) AS first_year, max(year) AS last_year
      FROM kept GROUP BY constructorId),
t AS (SELECT constructorId, min(name) AS name FROM constructors GROUP BY constructorId)
SELECT t.constructorId AS constructor_id, t.name, coalesce(s.entries, 0) AS entries,
       coalesce(s.wins, 0) AS wins, coalesce(s.podiums, 0) AS podiums, coalesce(s.points, 0.0) AS points,
       coalesce(s.seasons, 0) AS seasons, s.first_year, s.last_year
FROM t LEFT JOIN s ON t.constructorId = s.constructorId
