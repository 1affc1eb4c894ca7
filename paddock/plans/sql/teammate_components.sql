WITH RECURSIVE e AS (
  SELECT DISTINCT raceId, constructorId, driverId FROM results
  WHERE raceId IS NOT NULL AND driverId IS NOT NULL AND constructorId IS NOT NULL),
edges AS (SELECT DISTINCT a.driverId AS src, b.driverId AS dst FROM e a JOIN e b
          ON a.raceId = b.raceId AND a.constructorId = b.constructorId),
reach(src, dst) AS (SELECT src, dst FROM edges UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src),
comp AS (SELECT src AS driverId, min(dst) AS component_id FROM reach GROUP BY src)
SELECT driverId AS driver_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size FROM comp
