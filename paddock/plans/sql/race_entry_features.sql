WITH cur AS (
  SELECT r.*, coalesce(CAST(r.points AS DOUBLE), 0) AS pts, ra.year, ra.circuitId,
         dense_rank() OVER (ORDER BY ra.date NULLS LAST, ra.raceId) AS seq
  FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1) r
  JOIN races ra ON r.raceId = ra.raceId),
quali AS (
  SELECT raceId, driverId, min(position) AS position
  FROM (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1)
  GROUP BY raceId, driverId),
driven AS (
  SELECT driverId, seq, sum(pts) AS pts, coalesce(max(CAST(position = 1 AS INT)), 0) AS won
  FROM cur WHERE driverId IS NOT NULL GROUP BY driverId, seq),
past AS (
  SELECT driverId, seq, count(*) OVER w AS starts, coalesce(sum(won) OVER w, 0) AS wins,
         coalesce(sum(pts) OVER (PARTITION BY driverId ORDER BY seq ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING), 0) AS form
  FROM driven WINDOW w AS (PARTITION BY driverId ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
here AS (
  SELECT driverId, seq, min(best) OVER (PARTITION BY driverId, circuitId ORDER BY seq
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
  FROM (SELECT driverId, circuitId, seq, min(position) AS best FROM cur
        WHERE driverId IS NOT NULL AND circuitId IS NOT NULL GROUP BY ALL)),
team AS (
  SELECT constructorId, seq, coalesce(sum(pts) OVER (PARTITION BY constructorId, year ORDER BY seq
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pts
  FROM (SELECT constructorId, year, seq, sum(pts) AS pts FROM cur WHERE constructorId IS NOT NULL GROUP BY ALL))
SELECT c.resultId AS result_id, c.raceId AS race_id, c.year AS race_year, c.driverId AS driver_id,
       c.constructorId AS constructor_id, c.circuitId AS circuit_id, c.grid, c.position AS finish_position,
       q.position AS qualifying_position, p.starts AS starts_before, p.wins AS wins_before, p.form AS form_points,
       t.pts AS team_points_before, h.best AS best_here_before
FROM cur c
LEFT JOIN quali q ON c.raceId = q.raceId AND c.driverId = q.driverId
LEFT JOIN past p ON c.driverId = p.driverId AND c.seq = p.seq
LEFT JOIN here h ON c.driverId = h.driverId AND c.seq = h.seq
LEFT JOIN team t ON c.constructorId = t.constructorId AND c.seq = t.seq
