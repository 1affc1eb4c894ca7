WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
w AS (SELECT k.driverId, k.raceId, k.date, d.dob FROM kept k JOIN drivers d ON d.driverId = k.driverId
      WHERE k.position = 1),
f AS (SELECT * FROM w QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY date ASC NULLS LAST, raceId) = 1)
SELECT driverId AS driver_id, raceId AS race_id, date AS race_date, dob,
       CAST(year(date) - year(dob) - CASE WHEN month(date) < month(dob)
            OR (month(date) = month(dob) AND day(date) < day(dob)) THEN 1 ELSE 0 END AS INT) AS age_years
FROM f
