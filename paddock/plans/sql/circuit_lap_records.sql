WITH laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
k AS (SELECT l.*, r.circuitId, r.year FROM laps l JOIN races r ON l.raceId = r.raceId
      WHERE r.circuitId IS NOT NULL AND l.milliseconds IS NOT NULL)
SELECT circuitId AS circuit_id, milliseconds AS record_ms, raceId AS race_id, year AS race_year,
       driverId AS driver_id, lap
FROM k QUALIFY milliseconds = min(milliseconds) OVER (PARTITION BY circuitId)
