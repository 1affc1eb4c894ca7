WITH names AS (SELECT driverId, min(name.forename || ' ' || name.surname) AS driver_name FROM drivers GROUP BY driverId),
teams AS (SELECT constructorId, min(name) AS team FROM constructors GROUP BY constructorId),
places AS (SELECT circuitId, name FROM circuits QUALIFY row_number() OVER (PARTITION BY circuitId ORDER BY file_date DESC) = 1),
r AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
q AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1),
s AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
l AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
entries AS (SELECT raceId, list({result_id: resultId, driver_id: driverId, driver_name: driver_name, team: team, grid: grid,
    position: position, points: points, time: time} ORDER BY resultId NULLS FIRST) AS items
  FROM r LEFT JOIN names USING (driverId) LEFT JOIN teams USING (constructorId) GROUP BY raceId),
sessions AS (SELECT raceId, list({qualify_id: qualifyId, driver_id: driverId, position: position, q1: q1, q2: q2, q3: q3}
    ORDER BY qualifyId NULLS FIRST) AS items FROM q GROUP BY raceId),
stops AS (SELECT raceId, list({driver_id: driverId, stop: stop, lap: lap, milliseconds: milliseconds}
    ORDER BY driverId NULLS FIRST, stop NULLS FIRST) AS items FROM s GROUP BY raceId),
laps AS (SELECT raceId, list({driver_id: driverId, lap: lap, position: position, milliseconds: milliseconds}
    ORDER BY driverId NULLS FIRST, lap NULLS FIRST) AS items FROM l GROUP BY raceId)
SELECT races.raceId AS race_id, year AS race_year, races.name AS race_name, date AS race_date, places.name AS circuit_name,
  coalesce(entries.items, []) AS entries, coalesce(sessions.items, []) AS qualifying,
  coalesce(stops.items, []) AS stops, coalesce(laps.items, []) AS laps
FROM races LEFT JOIN places USING (circuitId) LEFT JOIN entries USING (raceId) LEFT JOIN sessions USING (raceId)
LEFT JOIN stops USING (raceId) LEFT JOIN laps USING (raceId)
