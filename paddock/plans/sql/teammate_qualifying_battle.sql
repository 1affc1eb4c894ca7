WITH qcur AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1),
e AS (SELECT r.year, q.raceId, q.constructorId, q.driverId, min(q.position) AS pos FROM qcur q
      JOIN races r ON q.raceId = r.raceId
      WHERE q.driverId IS NOT NULL AND q.constructorId IS NOT NULL AND q.position IS NOT NULL
      GROUP BY r.year, q.raceId, q.constructorId, q.driverId)
SELECT a.year AS race_year, a.constructorId AS constructor_id, a.driverId AS driver_a, b.driverId AS driver_b,
       count(*) AS sessions, count(*) FILTER (WHERE a.pos < b.pos) AS a_ahead, count(*) FILTER (WHERE b.pos < a.pos) AS b_ahead
FROM e a JOIN e b ON a.raceId = b.raceId AND a.constructorId = b.constructorId AND a.driverId < b.driverId
GROUP BY 1, 2, 3, 4
