WITH c AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1),
t AS (SELECT qualifyId, raceId, driverId, s.session, CASE WHEN regexp_full_match(s.txt, '[0-9]+:[0-9]{2}\.[0-9]{3}')
        THEN CAST(split_part(s.txt, ':', 1) AS INT) * 60000 + CAST(replace(split_part(s.txt, ':', 2), '.', '') AS INT) END AS ms
      FROM c, LATERAL (VALUES (1, q1), (2, q2), (3, q3)) s(session, txt) WHERE raceId IS NOT NULL),
r AS (SELECT *, greatest(1, coalesce(max(session) FILTER (WHERE ms IS NOT NULL) OVER (PARTITION BY qualifyId), 1)) AS reached FROM t)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, session, ms AS time_ms,
       CASE WHEN ms IS NOT NULL THEN CAST(1 + (SELECT count(*) FROM t o WHERE o.raceId = r.raceId AND o.session = r.session AND o.ms < r.ms) AS INT) END AS session_rank,
       session < reached AS advanced
FROM r WHERE session <= reached
