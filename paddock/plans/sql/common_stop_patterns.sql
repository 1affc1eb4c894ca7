WITH lengths AS (
  SELECT raceId, max(lap) AS length FROM (SELECT raceId, lap FROM lap_times UNION ALL SELECT raceId, lap FROM pit_stops) GROUP BY raceId),
entries AS (
  SELECT circuitId, raceId, driverId, list_distinct(list(10 * (lap - 1) // length)) AS tenths
  FROM (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1)
  JOIN races USING (raceId) JOIN lengths USING (raceId) WHERE lap > 0 GROUP BY circuitId, raceId, driverId),
patterns AS (
  SELECT n, list_filter(range(10), lambda i: (n >> i) & 1 = 1) AS wanted FROM range(1, 1024) t(n)),
totals AS (SELECT circuitId, count(*) AS total FROM entries GROUP BY circuitId)
SELECT e.circuitId AS circuit_id, array_to_string(wanted, ',') AS pattern, count(*) AS entries, count(*) / any_value(total) AS share
FROM entries e JOIN totals t ON e.circuitId IS NOT DISTINCT FROM t.circuitId JOIN patterns ON list_has_all(tenths, wanted)
GROUP BY e.circuitId, n, wanted HAVING count(*) >= 2 AND count(*) * 10 >= any_value(total)
