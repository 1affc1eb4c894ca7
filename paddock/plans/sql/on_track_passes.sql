WITH l AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
s AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
m AS (SELECT n.raceId, n.driverId, n.lap, n.position, p.position AS was
      FROM l n JOIN l p ON p.raceId = n.raceId AND p.driverId = n.driverId AND p.lap = n.lap - 1
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.raceId = n.raceId AND s.driverId = n.driverId AND s.lap IN (n.lap - 1, n.lap)))
SELECT a.raceId AS race_id, a.lap, a.driverId AS passing_driver_id, b.driverId AS passed_driver_id, a.position
FROM m a JOIN m b ON a.raceId = b.raceId AND a.lap = b.lap AND a.was > b.was AND a.position < b.position
