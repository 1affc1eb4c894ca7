WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS laps, avg(milliseconds) AS mean_ms,
       CAST(median(milliseconds) AS DOUBLE) AS median_ms, stddev_samp(milliseconds) AS stddev_ms,
       min(milliseconds) AS min_ms, max(milliseconds) AS max_ms
FROM laps WHERE milliseconds IS NOT NULL GROUP BY raceId, driverId
