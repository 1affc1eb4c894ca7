WITH stops AS (SELECT * FROM pit_stops QUALIFY row_number() OVER (PARTITION BY raceId, driverId, stop ORDER BY file_date DESC) = 1),
r AS (SELECT *, CAST(rank() OVER (PARTITION BY raceId ORDER BY milliseconds) AS INT) AS rnk FROM stops
      WHERE milliseconds IS NOT NULL)
SELECT raceId AS race_id, driverId AS driver_id, stop, lap, milliseconds, rnk AS rank FROM r WHERE rnk <= 3
