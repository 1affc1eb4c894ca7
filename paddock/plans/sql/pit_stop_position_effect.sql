WITH stops AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1), laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT s.raceId AS race_id, s.driverId AS driver_id, s.stop, s.lap, b.position AS position_before,
       a.position AS position_after, b.position - a.position AS change
FROM stops s
LEFT JOIN laps b ON b.raceId = s.raceId AND b.driverId = s.driverId AND b.lap = s.lap - 1
LEFT JOIN laps a ON a.raceId = s.raceId AND a.driverId = s.driverId AND a.lap = s.lap + 1
