WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
e AS (SELECT raceId, driverId, lap,
             CASE WHEN count(*) FILTER (WHERE milliseconds IS NULL) OVER w = 0
                  THEN sum(CAST(milliseconds AS BIGINT)) OVER w END AS elapsed_ms
      FROM laps WINDOW w AS (PARTITION BY raceId, driverId ORDER BY lap ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT raceId AS race_id, driverId AS driver_id, lap, CAST(elapsed_ms AS BIGINT) AS elapsed_ms,
       CAST(elapsed_ms - min(elapsed_ms) OVER (PARTITION BY raceId, lap) AS BIGINT) AS gap_ms
FROM e
