WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
p AS (SELECT DISTINCT raceId, driverId, lap FROM pit_stops WHERE lap IS NOT NULL),
s AS (SELECT l.raceId, l.driverId, l.lap, l.milliseconds,
             1 + (SELECT count(*) FROM p WHERE p.raceId = l.raceId AND p.driverId = l.driverId AND p.lap < l.lap) AS stint
      FROM laps l)
SELECT raceId AS race_id, driverId AS driver_id, CAST(stint AS INT) AS stint, min(lap) AS first_lap,
       max(lap) AS last_lap, count(*) AS laps, avg(milliseconds) AS mean_ms
FROM s GROUP BY raceId, driverId, stint
