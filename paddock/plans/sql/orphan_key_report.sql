SELECT 'results' AS table_name, 'raceId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE raceId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM results
UNION ALL
SELECT 'results', 'raceId', 'unknown', count(*), count(DISTINCT raceId) FROM results WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE raceId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM qualifying
UNION ALL
SELECT 'qualifying', 'raceId', 'unknown', count(*), count(DISTINCT raceId) FROM qualifying WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE raceId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM pit_stops
UNION ALL
SELECT 'pit_stops', 'raceId', 'unknown', count(*), count(DISTINCT raceId) FROM pit_stops WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE raceId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM lap_times
UNION ALL
SELECT 'lap_times', 'raceId', 'unknown', count(*), count(DISTINCT raceId) FROM lap_times WHERE raceId IS NOT NULL AND raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL)
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE driverId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM results
UNION ALL
SELECT 'results', 'driverId', 'unknown', count(*), count(DISTINCT driverId) FROM results WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE driverId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM qualifying
UNION ALL
SELECT 'qualifying', 'driverId', 'unknown', count(*), count(DISTINCT driverId) FROM qualifying WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE driverId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM pit_stops
UNION ALL
SELECT 'pit_stops', 'driverId', 'unknown', count(*), count(DISTINCT driverId) FROM pit_stops WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE driverId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM lap_times
UNION ALL
SELECT 'lap_times', 'driverId', 'unknown', count(*), count(DISTINCT driverId) FROM lap_times WHERE driverId IS NOT NULL AND driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL)
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE constructorId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM results
UNION ALL
SELECT 'results', 'constructorId', 'unknown', count(*), count(DISTINCT constructorId) FROM results WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE constructorId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM qualifying
UNION ALL
SELECT 'qualifying', 'constructorId', 'unknown', count(*), count(DISTINCT constructorId) FROM qualifying WHERE constructorId IS NOT NULL AND constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL)
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, 'null' AS problem, count(*) FILTER (WHERE circuitId IS NULL) AS bad_rows, CAST(0 AS BIGINT) AS distinct_keys FROM races
UNION ALL
SELECT 'races', 'circuitId', 'unknown', count(*), count(DISTINCT circuitId) FROM races WHERE circuitId IS NOT NULL AND circuitId NOT IN (SELECT circuitId FROM circuits WHERE circuitId IS NOT NULL)
