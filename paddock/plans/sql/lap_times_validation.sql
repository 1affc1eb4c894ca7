WITH f AS (
  SELECT l.*,
    (l.raceId IS NULL OR l.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)) AS unknown_race,
    (l.driverId IS NULL OR l.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)) AS unknown_driver,
    (l.time IS NOT NULL AND l.time <> '\N') AS time_present
  FROM lap_times l),
c AS (SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE NOT time_present) AS missing_time,
    count(*) FILTER (WHERE milliseconds IS NULL) AS null_milliseconds,
    count(*) FILTER (WHERE position IS NULL) AS null_position,
    count(*) FILTER (WHERE milliseconds <= 0) AS nonpositive_milliseconds,
    count(*) FILTER (WHERE time_present AND milliseconds IS NOT NULL AND time <> CAST(floor(milliseconds / 60000) AS BIGINT) || ':' || lpad(CAST(CAST(floor((milliseconds % 60000) / 1000) AS BIGINT) AS VARCHAR), 2, '0') || '.' || lpad(CAST(milliseconds % 1000 AS VARCHAR), 3, '0')) AS time_mismatch,
    count(*) FILTER (WHERE unknown_race) AS unknown_race,
    count(*) FILTER (WHERE unknown_driver) AS unknown_driver FROM f)
SELECT rule, failing_rows, total_rows FROM c
UNPIVOT (failing_rows FOR rule IN (missing_time, null_milliseconds, null_position, nonpositive_milliseconds,
         time_mismatch, unknown_race, unknown_driver))
