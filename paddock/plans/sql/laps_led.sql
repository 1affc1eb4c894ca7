WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT r.year AS race_year, l.driverId AS driver_id, count(*) AS laps_led, count(DISTINCT l.raceId) AS races_led
FROM laps l JOIN races r ON l.raceId = r.raceId WHERE l.position = 1 GROUP BY r.year, l.driverId
