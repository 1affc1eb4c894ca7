WITH team AS (
  SELECT raceId, driverId, min(constructorId) AS team
  FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
  WHERE constructorId IS NOT NULL GROUP BY raceId, driverId),
stops AS (
  SELECT p.raceId, team, p.driverId, stop, milliseconds AS ms, date_part('epoch', try_cast(p.time AS TIME)) * 1000 AS begin
  FROM (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1) p
  JOIN team t ON p.raceId = t.raceId AND p.driverId = t.driverId
  WHERE milliseconds IS NOT NULL AND try_cast(p.time AS TIME) IS NOT NULL)
SELECT a.raceId AS race_id, a.team AS constructor_id, a.driverId AS first_driver_id, a.stop AS first_stop,
       b.driverId AS second_driver_id, b.stop AS second_stop,
       CAST(least(a.begin + a.ms, b.begin + b.ms) - b.begin AS BIGINT) AS overlap_ms
FROM stops a JOIN stops b ON a.raceId = b.raceId AND a.team = b.team AND a.driverId <> b.driverId
WHERE (a.begin < b.begin OR a.begin = b.begin AND a.driverId < b.driverId)
  AND least(a.begin + a.ms, b.begin + b.ms) > b.begin
