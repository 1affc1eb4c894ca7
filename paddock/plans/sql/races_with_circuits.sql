SELECT r.raceId AS race_id, r.year AS race_year, r.round, r.circuitId AS circuit_id, r.name AS race_name,
       r.date, r.time, c.name AS circuit_name, c.location, c.country AS country_race, c.lat AS latitude,
       c.lng AS longitude, c.alt AS altitude
FROM races r JOIN (SELECT * FROM circuits WHERE file_date = '2024-07-09') c ON r.circuitId = c.circuitId
