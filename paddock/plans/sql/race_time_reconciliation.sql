WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1), laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
ls AS (SELECT raceId, driverId, sum(CAST(milliseconds AS BIGINT)) AS lap_ms_sum, count(*) AS laps_counted,
              count(*) FILTER (WHERE milliseconds IS NULL) AS missing_ms_laps FROM laps GROUP BY raceId, driverId)
SELECT c.resultId AS result_id, c.raceId AS race_id, c.driverId AS driver_id, c.milliseconds AS result_ms,
       c.laps AS result_laps, CAST(ls.lap_ms_sum AS BIGINT) AS lap_ms_sum, coalesce(ls.laps_counted, 0) AS laps_counted,
       coalesce(ls.missing_ms_laps, 0) AS missing_ms_laps,
       coalesce(ls.lap_ms_sum = c.milliseconds AND coalesce(ls.laps_counted, 0) = c.laps
                AND coalesce(ls.missing_ms_laps, 0) = 0, false) AS matches
FROM cur c LEFT JOIN ls ON c.raceId = ls.raceId AND c.driverId = ls.driverId
WHERE c.milliseconds IS NOT NULL
