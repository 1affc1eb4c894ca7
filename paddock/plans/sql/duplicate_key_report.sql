SELECT 'circuits' AS table_name, 'circuitId,file_date' AS key_columns, (SELECT count(*) FROM circuits) AS total_rows,
       (SELECT count(*) FROM (SELECT circuitId, file_date FROM circuits GROUP BY circuitId, file_date)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT circuitId, file_date FROM circuits GROUP BY circuitId, file_date HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM circuits) - (SELECT count(*) FROM (SELECT DISTINCT * FROM circuits)) AS surplus_copies
UNION ALL
SELECT 'constructors' AS table_name, 'constructorId' AS key_columns, (SELECT count(*) FROM constructors) AS total_rows,
       (SELECT count(*) FROM (SELECT constructorId FROM constructors GROUP BY constructorId)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT constructorId FROM constructors GROUP BY constructorId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM constructors) - (SELECT count(*) FROM (SELECT DISTINCT * FROM constructors)) AS surplus_copies
UNION ALL
SELECT 'drivers' AS table_name, 'driverId' AS key_columns, (SELECT count(*) FROM drivers) AS total_rows,
       (SELECT count(*) FROM (SELECT driverId FROM drivers GROUP BY driverId)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT driverId FROM drivers GROUP BY driverId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM drivers) - (SELECT count(*) FROM (SELECT DISTINCT * FROM drivers)) AS surplus_copies
UNION ALL
SELECT 'races' AS table_name, 'raceId' AS key_columns, (SELECT count(*) FROM races) AS total_rows,
       (SELECT count(*) FROM (SELECT raceId FROM races GROUP BY raceId)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT raceId FROM races GROUP BY raceId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM races) - (SELECT count(*) FROM (SELECT DISTINCT * FROM races)) AS surplus_copies
UNION ALL
SELECT 'results' AS table_name, 'resultId' AS key_columns, (SELECT count(*) FROM results) AS total_rows,
       (SELECT count(*) FROM (SELECT resultId FROM results GROUP BY resultId)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT resultId FROM results GROUP BY resultId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM results) - (SELECT count(*) FROM (SELECT DISTINCT * FROM results)) AS surplus_copies
UNION ALL
SELECT 'qualifying' AS table_name, 'qualifyId' AS key_columns, (SELECT count(*) FROM qualifying) AS total_rows,
       (SELECT count(*) FROM (SELECT qualifyId FROM qualifying GROUP BY qualifyId)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT qualifyId FROM qualifying GROUP BY qualifyId HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM qualifying) - (SELECT count(*) FROM (SELECT DISTINCT * FROM qualifying)) AS surplus_copies
UNION ALL
SELECT 'pit_stops' AS table_name, 'raceId,driverId,stop' AS key_columns, (SELECT count(*) FROM pit_stops) AS total_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM pit_stops GROUP BY raceId, driverId, stop)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT raceId, driverId, stop FROM pit_stops GROUP BY raceId, driverId, stop HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM pit_stops) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pit_stops)) AS surplus_copies
UNION ALL
SELECT 'lap_times' AS table_name, 'raceId,driverId,lap' AS key_columns, (SELECT count(*) FROM lap_times) AS total_rows,
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM lap_times GROUP BY raceId, driverId, lap)) AS distinct_keys,
       (SELECT count(*) FROM (SELECT raceId, driverId, lap FROM lap_times GROUP BY raceId, driverId, lap HAVING count(*) > 1)) AS repeated_keys,
       (SELECT count(*) FROM lap_times) - (SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)) AS surplus_copies
