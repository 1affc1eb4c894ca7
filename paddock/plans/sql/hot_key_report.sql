SELECT 'results' AS table_name, 'raceId' AS column_name, CAST(raceId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM results) AS share
FROM results GROUP BY raceId HAVING count(*) >= 0.01 * (SELECT count(*) FROM results)
UNION ALL
SELECT 'results' AS table_name, 'driverId' AS column_name, CAST(driverId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM results) AS share
FROM results GROUP BY driverId HAVING count(*) >= 0.01 * (SELECT count(*) FROM results)
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId' AS column_name, CAST(raceId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM lap_times) AS share
FROM lap_times GROUP BY raceId HAVING count(*) >= 0.01 * (SELECT count(*) FROM lap_times)
UNION ALL
SELECT 'lap_times' AS table_name, 'driverId' AS column_name, CAST(driverId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM lap_times) AS share
FROM lap_times GROUP BY driverId HAVING count(*) >= 0.01 * (SELECT count(*) FROM lap_times)
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId' AS column_name, CAST(raceId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM pit_stops) AS share
FROM pit_stops GROUP BY raceId HAVING count(*) >= 0.01 * (SELECT count(*) FROM pit_stops)
UNION ALL
SELECT 'pit_stops' AS table_name, 'driverId' AS column_name, CAST(driverId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM pit_stops) AS share
FROM pit_stops GROUP BY driverId HAVING count(*) >= 0.01 * (SELECT count(*) FROM pit_stops)
UNION ALL
SELECT 'qualifying' AS table_name, 'raceId' AS column_name, CAST(raceId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM qualifying) AS share
FROM qualifying GROUP BY raceId HAVING count(*) >= 0.01 * (SELECT count(*) FROM qualifying)
UNION ALL
SELECT 'qualifying' AS table_name, 'driverId' AS column_name, CAST(driverId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM qualifying) AS share
FROM qualifying GROUP BY driverId HAVING count(*) >= 0.01 * (SELECT count(*) FROM qualifying)
UNION ALL
SELECT 'results' AS table_name, 'constructorId' AS column_name, CAST(constructorId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM results) AS share
FROM results GROUP BY constructorId HAVING count(*) >= 0.01 * (SELECT count(*) FROM results)
UNION ALL
SELECT 'qualifying' AS table_name, 'constructorId' AS column_name, CAST(constructorId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM qualifying) AS share
FROM qualifying GROUP BY constructorId HAVING count(*) >= 0.01 * (SELECT count(*) FROM qualifying)
UNION ALL
SELECT 'races' AS table_name, 'circuitId' AS column_name, CAST(circuitId AS VARCHAR) AS key_value, count(*) AS rows,
       count(*) / (SELECT count(*) FROM races) AS share
FROM races GROUP BY circuitId HAVING count(*) >= 0.01 * (SELECT count(*) FROM races)
