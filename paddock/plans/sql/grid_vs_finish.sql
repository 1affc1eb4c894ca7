WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, grid, position,
       grid - position AS places_gained
FROM cur WHERE position IS NOT NULL AND grid > 0
