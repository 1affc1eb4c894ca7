WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.position, p.position AS previous_position,
       p.position - l.position AS change
FROM laps l LEFT JOIN laps p ON p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap = l.lap - 1
