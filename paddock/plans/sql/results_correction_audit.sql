WITH v AS (SELECT resultId, count(*) AS versions FROM (SELECT DISTINCT resultId, raceId, driverId, constructorId, number, grid, position, positionText, positionOrder, points, laps, time, milliseconds, fastestLap, rank, fastestLapTime, fastestLapSpeed, statusId FROM results)
           GROUP BY resultId HAVING count(*) >= 2),
fst AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date) = 1),
lst AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT v.resultId AS result_id, v.versions, f.file_date AS first_file_date, l.file_date AS latest_file_date,
       f.points AS first_points, l.points AS latest_points, f.positionText AS first_position_text,
       l.positionText AS latest_position_text
FROM v JOIN fst f ON f.resultId = v.resultId JOIN lst l ON l.resultId = v.resultId
