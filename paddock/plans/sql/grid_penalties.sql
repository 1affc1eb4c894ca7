WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1), qcur AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1),
g AS (SELECT raceId, driverId, min(grid) AS grid FROM cur GROUP BY raceId, driverId),
q AS (SELECT raceId, driverId, min(position) AS qualifying_position FROM qcur GROUP BY raceId, driverId)
SELECT q.raceId AS race_id, q.driverId AS driver_id, q.qualifying_position, g.grid,
       g.grid - q.qualifying_position AS grid_drop, g.grid = 0 AS pit_lane_start
FROM q JOIN g ON q.raceId = g.raceId AND q.driverId = g.driverId
WHERE g.grid IS NOT NULL AND q.qualifying_position IS NOT NULL AND g.grid <> q.qualifying_position
