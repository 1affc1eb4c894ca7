WITH deliveries AS (
  SELECT file_date AS d, row_number() OVER (ORDER BY file_date) AS n FROM (SELECT DISTINCT file_date FROM results)),
-- the results as they stood after every delivery
states AS (
  SELECT n, r.* FROM deliveries JOIN results r ON r.file_date <= d
  QUALIFY row_number() OVER (PARTITION BY n, resultId ORDER BY file_date DESC) = 1),
totals AS (
  SELECT n, year, driverId, sum(coalesce(CAST(points AS DOUBLE), 0)) AS points, count(*) FILTER (WHERE position = 1) AS wins
  FROM states JOIN races USING (raceId) WHERE driverId IS NOT NULL GROUP BY n, year, driverId),
ranked AS (
  SELECT *, CAST(rank() OVER (PARTITION BY n, year ORDER BY points DESC, wins DESC) AS INT) AS standing FROM totals),
marked AS (
  SELECT *, CASE WHEN lag(n) OVER w = n - 1 AND lag(points) OVER w = points AND lag(wins) OVER w = wins
                  AND lag(standing) OVER w = standing THEN 0 ELSE 1 END AS fresh
  FROM ranked WINDOW w AS (PARTITION BY year, driverId ORDER BY n)),
grouped AS (SELECT *, sum(fresh) OVER (PARTITION BY year, driverId ORDER BY n) AS version FROM marked),
versions AS (
  SELECT year, driverId, points, wins, standing, min(n) AS first, max(n) + 1 AS next
  FROM grouped GROUP BY year, driverId, version, points, wins, standing)
SELECT year AS race_year, driverId AS driver_id, points, wins, standing, f.d AS valid_from, t.d AS valid_to
FROM versions JOIN deliveries f ON f.n = first LEFT JOIN deliveries t ON t.n = next
