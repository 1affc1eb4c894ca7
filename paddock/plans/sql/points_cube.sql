WITH cur AS (
  SELECT ra.year AS race_year, ra.circuitId AS circuit_id, r.constructorId AS constructor_id, d.nationality,
         coalesce(CAST(r.points AS DOUBLE), 0) AS points, r.position, r.driverId
  FROM (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1) r
  JOIN races ra ON r.raceId = ra.raceId LEFT JOIN drivers d ON r.driverId = d.driverId)
SELECT coalesce(nullif(concat_ws(',', CASE WHEN grouping(race_year) = 0 THEN 'race_year' END,
                                 CASE WHEN grouping(circuit_id) = 0 THEN 'circuit_id' END,
                                 CASE WHEN grouping(constructor_id) = 0 THEN 'constructor_id' END,
                                 CASE WHEN grouping(nationality) = 0 THEN 'nationality' END), ''), 'total') AS level,
       race_year, circuit_id, constructor_id, nationality, sum(points) AS points,
       count(*) FILTER (WHERE position = 1) AS wins, count(DISTINCT driverId) AS drivers
FROM cur GROUP BY CUBE (race_year, circuit_id, constructor_id, nationality)
