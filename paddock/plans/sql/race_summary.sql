WITH cur AS (SELECT * FROM results QUALIFY row_number() OVER (PARTITION BY resultId ORDER BY file_date DESC) = 1), laps AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1),
rs AS (SELECT raceId, count(*) AS entrants, count(position) AS finishers,
              min(driverId) FILTER (WHERE position = 1) AS winner_driver_id,
              min(driverId) FILTER (WHERE grid = 1) AS pole_driver_id FROM cur GROUP BY raceId),
ls AS (SELECT raceId, min(milliseconds) AS fastest_lap_ms, count(*) AS laps_recorded FROM laps GROUP BY raceId)
SELECT r.raceId AS race_id, r.year AS race_year, r.name AS race_name, coalesce(rs.entrants, 0) AS entrants,
       coalesce(rs.finishers, 0) AS finishers, rs.winner_driver_id, rs.pole_driver_id, ls.fastest_lap_ms,
       coalesce(ls.laps_recorded, 0) AS laps_recorded
FROM races r LEFT JOIN rs ON r.raceId = rs.raceId LEFT JOIN ls ON r.raceId = ls.raceId
