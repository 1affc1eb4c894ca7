SELECT 'circuits' AS table_name, 'circuitId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT circuitId) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'circuitRef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circuitRef IS NULL) AS nulls, count(*) FILTER (WHERE circuitRef IN ('\N', '')) AS placeholders, count(DISTINCT circuitRef) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE name IN ('\N', '')) AS placeholders, count(DISTINCT name) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'location' AS column_name, count(*) AS rows, count(*) FILTER (WHERE location IS NULL) AS nulls, count(*) FILTER (WHERE location IN ('\N', '')) AS placeholders, count(DISTINCT location) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) FILTER (WHERE country IS NULL) AS nulls, count(*) FILTER (WHERE country IN ('\N', '')) AS placeholders, count(DISTINCT country) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lat' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lat IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT lat) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'lng' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lng IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT lng) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'alt' AS column_name, count(*) AS rows, count(*) FILTER (WHERE alt IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT alt) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE url IN ('\N', '')) AS placeholders, count(DISTINCT url) AS distinct_values FROM circuits
UNION ALL
SELECT 'circuits' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS nulls, count(*) FILTER (WHERE file_date IN ('\N', '')) AS placeholders, count(DISTINCT file_date) AS distinct_values FROM circuits
UNION ALL
SELECT 'constructors' AS table_name, 'constructorId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT constructorId) AS distinct_values FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'constructorRef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorRef IS NULL) AS nulls, count(*) FILTER (WHERE constructorRef IN ('\N', '')) AS placeholders, count(DISTINCT constructorRef) AS distinct_values FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE name IN ('\N', '')) AS placeholders, count(DISTINCT name) AS distinct_values FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'nationality' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nationality IS NULL) AS nulls, count(*) FILTER (WHERE nationality IN ('\N', '')) AS placeholders, count(DISTINCT nationality) AS distinct_values FROM constructors
UNION ALL
SELECT 'constructors' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE url IN ('\N', '')) AS placeholders, count(DISTINCT url) AS distinct_values FROM constructors
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT driverId) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'driverRef' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverRef IS NULL) AS nulls, count(*) FILTER (WHERE driverRef IN ('\N', '')) AS placeholders, count(DISTINCT driverRef) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT number) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'code' AS column_name, count(*) AS rows, count(*) FILTER (WHERE code IS NULL) AS nulls, count(*) FILTER (WHERE code IN ('\N', '')) AS placeholders, count(DISTINCT code) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'name.forename' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name.forename IS NULL) AS nulls, count(*) FILTER (WHERE name.forename IN ('\N', '')) AS placeholders, count(DISTINCT name.forename) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'name.surname' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name.surname IS NULL) AS nulls, count(*) FILTER (WHERE name.surname IN ('\N', '')) AS placeholders, count(DISTINCT name.surname) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'dob' AS column_name, count(*) AS rows, count(*) FILTER (WHERE dob IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT dob) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'nationality' AS column_name, count(*) AS rows, count(*) FILTER (WHERE nationality IS NULL) AS nulls, count(*) FILTER (WHERE nationality IN ('\N', '')) AS placeholders, count(DISTINCT nationality) AS distinct_values FROM drivers
UNION ALL
SELECT 'drivers' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE url IN ('\N', '')) AS placeholders, count(DISTINCT url) AS distinct_values FROM drivers
UNION ALL
SELECT 'races' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT raceId) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'year' AS column_name, count(*) AS rows, count(*) FILTER (WHERE year IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT year) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'round' AS column_name, count(*) AS rows, count(*) FILTER (WHERE round IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT round) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE circuitId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT circuitId) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) FILTER (WHERE name IS NULL) AS nulls, count(*) FILTER (WHERE name IN ('\N', '')) AS placeholders, count(DISTINCT name) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE date IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT date) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS nulls, count(*) FILTER (WHERE time IN ('\N', '')) AS placeholders, count(DISTINCT time) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'url' AS column_name, count(*) AS rows, count(*) FILTER (WHERE url IS NULL) AS nulls, count(*) FILTER (WHERE url IN ('\N', '')) AS placeholders, count(DISTINCT url) AS distinct_values FROM races
UNION ALL
SELECT 'races' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS nulls, count(*) FILTER (WHERE file_date IN ('\N', '')) AS placeholders, count(DISTINCT file_date) AS distinct_values FROM races
UNION ALL
SELECT 'results' AS table_name, 'resultId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE resultId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT resultId) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT raceId) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT driverId) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT constructorId) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT number) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'grid' AS column_name, count(*) AS rows, count(*) FILTER (WHERE grid IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT grid) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT position) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionText' AS column_name, count(*) AS rows, count(*) FILTER (WHERE positionText IS NULL) AS nulls, count(*) FILTER (WHERE positionText IN ('\N', '')) AS placeholders, count(DISTINCT positionText) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'positionOrder' AS column_name, count(*) AS rows, count(*) FILTER (WHERE positionOrder IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT positionOrder) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'points' AS column_name, count(*) AS rows, count(*) FILTER (WHERE points IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT points) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'laps' AS column_name, count(*) AS rows, count(*) FILTER (WHERE laps IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT laps) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS nulls, count(*) FILTER (WHERE time IN ('\N', '')) AS placeholders, count(DISTINCT time) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'milliseconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE milliseconds IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT milliseconds) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fastestLap IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT fastestLap) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'rank' AS column_name, count(*) AS rows, count(*) FILTER (WHERE rank IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT rank) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapTime' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fastestLapTime IS NULL) AS nulls, count(*) FILTER (WHERE fastestLapTime IN ('\N', '')) AS placeholders, count(DISTINCT fastestLapTime) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'fastestLapSpeed' AS column_name, count(*) AS rows, count(*) FILTER (WHERE fastestLapSpeed IS NULL) AS nulls, count(*) FILTER (WHERE fastestLapSpeed IN ('\N', '')) AS placeholders, count(DISTINCT fastestLapSpeed) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'statusId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE statusId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT statusId) AS distinct_values FROM results
UNION ALL
SELECT 'results' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS nulls, count(*) FILTER (WHERE file_date IN ('\N', '')) AS placeholders, count(DISTINCT file_date) AS distinct_values FROM results
UNION ALL
SELECT 'qualifying' AS table_name, 'qualifyId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE qualifyId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT qualifyId) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT raceId) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT driverId) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE constructorId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT constructorId) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'number' AS column_name, count(*) AS rows, count(*) FILTER (WHERE number IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT number) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT position) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q1' AS column_name, count(*) AS rows, count(*) FILTER (WHERE q1 IS NULL) AS nulls, count(*) FILTER (WHERE q1 IN ('\N', '')) AS placeholders, count(DISTINCT q1) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q2' AS column_name, count(*) AS rows, count(*) FILTER (WHERE q2 IS NULL) AS nulls, count(*) FILTER (WHERE q2 IN ('\N', '')) AS placeholders, count(DISTINCT q2) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'q3' AS column_name, count(*) AS rows, count(*) FILTER (WHERE q3 IS NULL) AS nulls, count(*) FILTER (WHERE q3 IN ('\N', '')) AS placeholders, count(DISTINCT q3) AS distinct_values FROM qualifying
UNION ALL
SELECT 'qualifying' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS nulls, count(*) FILTER (WHERE file_date IN ('\N', '')) AS placeholders, count(DISTINCT file_date) AS distinct_values FROM qualifying
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT raceId) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT driverId) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'stop' AS column_name, count(*) AS rows, count(*) FILTER (WHERE stop IS NULL) AS nulls, count(*) FILTER (WHERE stop IN ('\N', '')) AS placeholders, count(DISTINCT stop) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'lap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lap IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT lap) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS nulls, count(*) FILTER (WHERE time IN ('\N', '')) AS placeholders, count(DISTINCT time) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'duration' AS column_name, count(*) AS rows, count(*) FILTER (WHERE duration IS NULL) AS nulls, count(*) FILTER (WHERE duration IN ('\N', '')) AS placeholders, count(DISTINCT duration) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'milliseconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE milliseconds IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT milliseconds) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'pit_stops' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS nulls, count(*) FILTER (WHERE file_date IN ('\N', '')) AS placeholders, count(DISTINCT file_date) AS distinct_values FROM pit_stops
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE raceId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT raceId) AS distinct_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS column_name, count(*) AS rows, count(*) FILTER (WHERE driverId IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT driverId) AS distinct_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'lap' AS column_name, count(*) AS rows, count(*) FILTER (WHERE lap IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT lap) AS distinct_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'position' AS column_name, count(*) AS rows, count(*) FILTER (WHERE position IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT position) AS distinct_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'time' AS column_name, count(*) AS rows, count(*) FILTER (WHERE time IS NULL) AS nulls, count(*) FILTER (WHERE time IN ('\N', '')) AS placeholders, count(DISTINCT time) AS distinct_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'milliseconds' AS column_name, count(*) AS rows, count(*) FILTER (WHERE milliseconds IS NULL) AS nulls, CAST(0 AS BIGINT) AS placeholders, count(DISTINCT milliseconds) AS distinct_values FROM lap_times
UNION ALL
SELECT 'lap_times' AS table_name, 'file_date' AS column_name, count(*) AS rows, count(*) FILTER (WHERE file_date IS NULL) AS nulls, count(*) FILTER (WHERE file_date IN ('\N', '')) AS placeholders, count(DISTINCT file_date) AS distinct_values FROM lap_times
