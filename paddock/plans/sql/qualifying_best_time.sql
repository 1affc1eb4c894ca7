WITH qcur AS (SELECT * FROM qualifying QUALIFY row_number() OVER (PARTITION BY qualifyId ORDER BY file_date DESC) = 1),
t AS (SELECT *, CASE WHEN regexp_full_match(q1, '\d+:\d{2}\.\d{3}') THEN CAST(CAST(regexp_extract(q1, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q1, ':(\d{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q1, '\.(\d{3})$', 1) AS BIGINT) AS INT) END AS q1_ms, CASE WHEN regexp_full_match(q2, '\d+:\d{2}\.\d{3}') THEN CAST(CAST(regexp_extract(q2, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q2, ':(\d{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q2, '\.(\d{3})$', 1) AS BIGINT) AS INT) END AS q2_ms, CASE WHEN regexp_full_match(q3, '\d+:\d{2}\.\d{3}') THEN CAST(CAST(regexp_extract(q3, '^(\d+):', 1) AS BIGINT) * 60000 + CAST(regexp_extract(q3, ':(\d{2})\.', 1) AS BIGINT) * 1000 + CAST(regexp_extract(q3, '\.(\d{3})$', 1) AS BIGINT) AS INT) END AS q3_ms FROM qcur),
b AS (SELECT *, least(q1_ms, q2_ms, q3_ms) AS best_ms FROM t)
SELECT qualifyId AS qualify_id, raceId AS race_id, driverId AS driver_id, q1_ms, q2_ms, q3_ms, best_ms,
       CASE WHEN q3_ms = best_ms THEN 'q3' WHEN q2_ms = best_ms THEN 'q2' WHEN q1_ms = best_ms THEN 'q1' END AS best_session
FROM b
