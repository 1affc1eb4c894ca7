WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1),
kept AS (SELECT c.*, r.year, r.date, r.circuitId, r.name AS race_name FROM cur c JOIN races r ON c.raceId = r.raceId),
ord AS (SELECT raceId, year, row_number() OVER (PARTITION BY year ORDER BY date ASC NULLS LAST, raceId) AS ord FROM races),
sc AS (SELECT raceId, constructorId, sum(CAST(coalesce(points, 0) AS DOUBLE)) AS pts
       FROM kept WHERE constructorId IS NOT NULL GROUP BY raceId, constructorId),
fst AS (SELECT o.year, sc.constructorId, min(o.ord) AS first_ord FROM sc JOIN ord o ON sc.raceId = o.raceId
        GROUP BY o.year, sc.constructorId),
grid AS (SELECT o.year, o.raceId, o.ord, f.constructorId FROM ord o JOIN fst f
         ON o.year IS NOT DISTINCT FROM f.year AND o.ord >= f.first_ord),
cum AS (SELECT g.year, g.raceId, g.constructorId,
               sum(coalesce(sc.pts, 0)) OVER (PARTITION BY g.year, g.constructorId ORDER BY g.ord
                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
        FROM grid g LEFT JOIN sc ON sc.raceId = g.raceId AND sc.constructorId = g.constructorId)
SELECT year AS race_year, raceId AS race_id, constructorId AS constructor_id, cumulative_points,
       CAST(rank() OVER (PARTITION BY raceId ORDER BY cumulative_points DESC) AS INT) AS standing
FROM cum
