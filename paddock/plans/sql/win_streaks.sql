WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
st AS (SELECT driverId, raceId, date, coalesce(bool_or(position = 1), false) AS won
       FROM kept WHERE driverId IS NOT NULL GROUP BY driverId, raceId, date),
sq AS (SELECT *, row_number() OVER (PARTITION BY driverId ORDER BY date ASC NULLS LAST, raceId) AS i FROM st),
w AS (SELECT *, i - row_number() OVER (PARTITION BY driverId ORDER BY date ASC NULLS LAST, raceId) AS g
      FROM sq WHERE won),
runs AS (SELECT driverId, g, count(*) AS len, min(i) AS first_i, arg_min(raceId, i) AS start_race
         FROM w GROUP BY driverId, g),
best AS (SELECT * FROM runs QUALIFY row_number() OVER (PARTITION BY driverId ORDER BY len DESC, first_i) = 1),
tot AS (SELECT driverId, count(*) AS total_wins FROM st WHERE won GROUP BY driverId)
SELECT b.driverId AS driver_id, t.total_wins, b.len AS longest_streak, b.start_race AS streak_start_race_id
FROM best b JOIN tot t ON b.driverId = t.driverId
