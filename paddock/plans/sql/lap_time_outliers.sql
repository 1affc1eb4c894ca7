WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
m AS (SELECT raceId, driverId, CAST(median(milliseconds) AS DOUBLE) AS median_ms FROM laps
      WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId)
SELECT l.raceId AS race_id, l.driverId AS driver_id, l.lap, l.milliseconds, m.median_ms,
       l.milliseconds / m.median_ms AS ratio
FROM laps l JOIN m ON l.raceId = m.raceId AND l.driverId = m.driverId
WHERE l.milliseconds > 1.5 * m.median_ms
