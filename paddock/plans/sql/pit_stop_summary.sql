WITH stops AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)
SELECT raceId AS race_id, driverId AS driver_id, count(*) AS stops, sum(CAST(milliseconds AS BIGINT)) AS total_ms,
       max(milliseconds) AS longest_ms, min(lap) AS first_stop_lap
FROM stops GROUP BY raceId, driverId
