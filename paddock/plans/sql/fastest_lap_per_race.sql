WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT raceId AS race_id, driverId AS driver_id, lap, milliseconds, time FROM laps
WHERE milliseconds IS NOT NULL
QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY raceId)
