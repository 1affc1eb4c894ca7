WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
s AS (SELECT driverId, count(*) AS entries, count(*) FILTER (WHERE position = 1) AS wins,
             count(*) FILTER (WHERE position BETWEEN 1 AND 3) AS podiums,
             count(*) FILTER (WHERE grid = 1) AS poles,
             sum(CAST(coalesce(points, 0) AS DOUBLE)) AS points, min(year) AS first_year, max(year) AS last_year
      FROM kept GROUP BY driverId)
SELECT d.driverId AS driver_id, d.name.forename || ' ' || d.name.surname AS driver_name,
       coalesce(s.entries, 0) AS entries, coalesce(s.wins, 0) AS wins, coalesce(s.podiums, 0) AS podiums,
       coalesce(s.poles, 0) AS poles, coalesce(s.points, 0.0) AS points, s.first_year, s.last_year
FROM drivers d LEFT JOIN s ON d.driverId = s.driverId
