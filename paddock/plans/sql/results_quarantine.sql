WITH f AS (
  SELECT r.*,
    r.raceId IS NOT NULL AND r.raceId NOT IN (SELECT raceId FROM races WHERE raceId IS NOT NULL) AS unknown_race,
    r.driverId IS NOT NULL AND r.driverId NOT IN (SELECT driverId FROM drivers WHERE driverId IS NOT NULL) AS unknown_driver,
    r.constructorId IS NOT NULL AND r.constructorId NOT IN (SELECT constructorId FROM constructors WHERE constructorId IS NOT NULL) AS unknown_constructor
  FROM results r),
g AS (SELECT *, list_sort(list_filter([
    CASE WHEN raceId IS NULL THEN 'null_race' END,
    CASE WHEN driverId IS NULL THEN 'null_driver' END,
    CASE WHEN constructorId IS NULL THEN 'null_constructor' END,
    CASE WHEN unknown_race THEN 'unknown_race' END,
    CASE WHEN unknown_driver THEN 'unknown_driver' END,
    CASE WHEN unknown_constructor THEN 'unknown_constructor' END,
    CASE WHEN points IS NULL THEN 'null_points' END,
    CASE WHEN (position IS NOT NULL AND positionText IS DISTINCT FROM CAST(position AS VARCHAR))
           OR (position IS NULL AND coalesce(regexp_full_match(positionText, '[0-9]+'), false)) THEN 'position_mismatch' END
  ], lambda x: x IS NOT NULL)) AS reasons FROM f)
SELECT resultId AS result_id, raceId AS race_id, driverId AS driver_id, constructorId AS constructor_id, file_date,
       len(reasons) = 0 AS valid, reasons FROM g
