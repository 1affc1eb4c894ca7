SELECT 'results' AS table_name, x.file_date, count(*) AS rows,
       count(*) FILTER (WHERE x.due IS NOT NULL AND x.file_date > x.due) AS late_rows,
       count(*) FILTER (WHERE x.first_date < x.file_date) AS redelivered_rows
FROM (SELECT t.file_date, min(t.file_date) OVER (PARTITION BY t.resultId) AS first_date,
             CASE WHEN r.raceId IS NULL THEN NULL WHEN r.date < DATE '2021-03-21' THEN '2021-03-21'
                  ELSE strftime(r.date + (7 - (isodow(r.date) % 7)) * INTERVAL 1 DAY, '%Y-%m-%d') END AS due
      FROM results t LEFT JOIN races r ON t.raceId = r.raceId) x
GROUP BY x.file_date
UNION ALL
SELECT 'qualifying' AS table_name, x.file_date, count(*) AS rows,
       count(*) FILTER (WHERE x.due IS NOT NULL AND x.file_date > x.due) AS late_rows,
       count(*) FILTER (WHERE x.first_date < x.file_date) AS redelivered_rows
FROM (SELECT t.file_date, min(t.file_date) OVER (PARTITION BY t.qualifyId) AS first_date,
             CASE WHEN r.raceId IS NULL THEN NULL WHEN r.date < DATE '2021-03-21' THEN '2021-03-21'
                  ELSE strftime(r.date + (7 - (isodow(r.date) % 7)) * INTERVAL 1 DAY, '%Y-%m-%d') END AS due
      FROM qualifying t LEFT JOIN races r ON t.raceId = r.raceId) x
GROUP BY x.file_date
UNION ALL
SELECT 'pit_stops' AS table_name, x.file_date, count(*) AS rows,
       count(*) FILTER (WHERE x.due IS NOT NULL AND x.file_date > x.due) AS late_rows,
       count(*) FILTER (WHERE x.first_date < x.file_date) AS redelivered_rows
FROM (SELECT t.file_date, min(t.file_date) OVER (PARTITION BY t.raceId, t.driverId, t.stop) AS first_date,
             CASE WHEN r.raceId IS NULL THEN NULL WHEN r.date < DATE '2021-03-21' THEN '2021-03-21'
                  ELSE strftime(r.date + (7 - (isodow(r.date) % 7)) * INTERVAL 1 DAY, '%Y-%m-%d') END AS due
      FROM pit_stops t LEFT JOIN races r ON t.raceId = r.raceId) x
GROUP BY x.file_date
UNION ALL
SELECT 'lap_times' AS table_name, x.file_date, count(*) AS rows,
       count(*) FILTER (WHERE x.due IS NOT NULL AND x.file_date > x.due) AS late_rows,
       count(*) FILTER (WHERE x.first_date < x.file_date) AS redelivered_rows
FROM (SELECT t.file_date, min(t.file_date) OVER (PARTITION BY t.raceId, t.driverId, t.lap) AS first_date,
             CASE WHEN r.raceId IS NULL THEN NULL WHEN r.date < DATE '2021-03-21' THEN '2021-03-21'
                  ELSE strftime(r.date + (7 - (isodow(r.date) % 7)) * INTERVAL 1 DAY, '%Y-%m-%d') END AS due
      FROM lap_times t LEFT JOIN races r ON t.raceId = r.raceId) x
GROUP BY x.file_date
