WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
p AS (SELECT raceId, driverId, count(*) AS laps, min(milliseconds) AS best_ms FROM laps
      GROUP BY raceId, driverId),
b AS (SELECT l.raceId, l.driverId, min(l.lap) AS best_lap FROM laps l JOIN p ON l.raceId = p.raceId
      AND l.driverId = p.driverId AND l.milliseconds = p.best_ms GROUP BY l.raceId, l.driverId)
SELECT p.raceId AS race_id, p.driverId AS driver_id, p.laps, p.best_ms, b.best_lap,
       CASE WHEN p.best_ms IS NOT NULL THEN CAST(rank() OVER (PARTITION BY p.raceId ORDER BY p.best_ms ASC NULLS LAST) AS INT) END AS race_rank
FROM p LEFT JOIN b ON p.raceId = b.raceId AND p.driverId = b.driverId
