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
cs AS (SELECT race_year, team, sum(points) AS total_points, count(*) FILTER (WHERE position = 1) AS wins FROM rr GROUP BY ALL),
csr AS (SELECT *, CAST(rank() OVER (PARTITION BY race_year ORDER BY total_points DESC NULLS LAST, wins DESC) AS INT) AS rank FROM cs)
SELECT race_year, team, CAST(total_points AS DOUBLE) AS total_points, wins, rank FROM csr
