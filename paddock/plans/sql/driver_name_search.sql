WITH n AS (
  SELECT driverId, name.forename AS forename, name.surname AS surname, driverRef, nationality,
         trim(regexp_replace(lower(strip_accents(coalesce(name.forename, '') || ' ' || coalesce(name.surname, ''))),
                             ' +', ' ', 'g')) AS folded
  FROM drivers)
SELECT driverId AS driver_id, forename, surname, driverRef AS driver_ref, nationality
FROM n WHERE contains(folded, 'oskar vellamir')
