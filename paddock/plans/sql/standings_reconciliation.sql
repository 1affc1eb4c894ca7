WITH rr AS (
  SELECT ra.year AS race_year, ra.name AS race_name, ra.date AS race_date, ci.location AS circuit_location,
         d.name.forename || ' ' || d.name.surname AS driver_name, d.number AS driver_number,
         d.nationality AS driver_nationality, co.name AS team, r.grid, r.fastestLapTime AS fastest_lap_time,
         r.time AS race_time, r.points, r.position
  FROM results r
  JOIN constructors co ON r.constructorId = co.constructorId
  JOIN drivers d ON r.driverId = d.driverId
  JOIN races ra ON r.raceId = ra.raceId
  JOIN (SELECT * FROM circuits WHERE file_date = '2024-07-09') ci ON ra.circuitId = ci.circuitId),
ds AS (SELECT race_year, driver_name, driver_nationality, team, sum(points) AS total_points,
              count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY ALL),
dsr AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank FROM ds),
cs AS (SELECT race_year, team, sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY ALL),
csr AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank FROM cs),
a AS (SELECT race_year, coalesce(sum(points), 0)::DOUBLE AS result_points, count(*) FILTER (WHERE position = 1) AS result_wins FROM rr GROUP BY race_year),
b AS (SELECT race_year, coalesce(sum(total_points), 0)::DOUBLE AS driver_points, coalesce(sum(wins), 0)::BIGINT AS driver_wins FROM dsr GROUP BY race_year),
c AS (SELECT race_year, coalesce(sum(total_points), 0)::DOUBLE AS constructor_points, coalesce(sum(wins), 0)::BIGINT AS constructor_wins FROM csr GROUP BY race_year)
SELECT a.race_year, a.result_points, coalesce(b.driver_points, 0)::DOUBLE AS driver_points,
       coalesce(c.constructor_points, 0)::DOUBLE AS constructor_points, a.result_wins,
       coalesce(b.driver_wins, 0)::BIGINT AS driver_wins, coalesce(c.constructor_wins, 0)::BIGINT AS constructor_wins,
       a.result_points = coalesce(b.driver_points, 0) AND a.result_points = coalesce(c.constructor_points, 0)
       AND a.result_wins = coalesce(b.driver_wins, 0) AND a.result_wins = coalesce(c.constructor_wins, 0) AS consistent
FROM a LEFT JOIN b ON a.race_year IS NOT DISTINCT FROM b.race_year LEFT JOIN c ON a.race_year IS NOT DISTINCT FROM c.race_year
