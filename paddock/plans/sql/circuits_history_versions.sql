WITH o AS (
  SELECT *, lag(struct_pack(circuitRef, name, location, country, lat, lng, alt, url)) OVER (PARTITION BY circuitId ORDER BY file_date) AS prev,
         row_number() OVER (PARTITION BY circuitId ORDER BY file_date) AS rn FROM circuits),
v AS (SELECT * FROM o WHERE rn = 1 OR prev IS DISTINCT FROM struct_pack(circuitRef, name, location, country, lat, lng, alt, url))
SELECT circuitId AS circuit_id, circuitRef AS circuit_ref, name, location, country, lat, lng, alt, url,
       file_date AS valid_from, lead(file_date) OVER (PARTITION BY circuitId ORDER BY file_date) AS valid_to,
       lead(file_date) OVER (PARTITION BY circuitId ORDER BY file_date) IS NULL AS is_current
FROM v
