"""Approximate answers stay within their stated error bounds."""

import math

import compare
from paddock.plans import lap_analytics

LAPS_SQL = """
WITH l AS (SELECT * FROM lap_times QUALIFY row_number() OVER (PARTITION BY raceId, driverId, lap ORDER BY file_date DESC) = 1)
SELECT r.circuitId, l.milliseconds FROM l JOIN races r ON l.raceId = r.raceId
WHERE r.circuitId IS NOT NULL AND l.milliseconds IS NOT NULL"""

DISTINCT_SQL = """
SELECT r.circuitId, count(*) AS laps, count(DISTINCT l.driverId) AS drivers
FROM lap_times l JOIN races r ON l.raceId = r.raceId WHERE r.circuitId IS NOT NULL GROUP BY 1"""


def test_percentiles_are_within_one_percent_of_rank(spark):
    tables = compare.data_dir("sf0.01")
    values = compare.duck(tables).execute(LAPS_SQL).fetchdf().groupby("circuitId")["milliseconds"]
    got = lap_analytics.approx_lap_time_percentiles_job(spark, tables).collect()
    assert len(got) == values.ngroups
    for row in got:
        ms = sorted(values.get_group(row.circuit_id))
        n = len(ms)
        assert row.laps == n
        for q, v in ((0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(ms) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n


def test_distinct_drivers_within_bound(spark):
    tables = compare.data_dir("odd")
    exact = {r[0]: (r[1], r[2]) for r in compare.duck(tables).execute(DISTINCT_SQL).fetchall()}
    got = lap_analytics.approx_distinct_drivers_per_circuit_job(spark, tables).collect()
    assert {r.circuit_id for r in got} == set(exact)
    for row in got:
        laps, drivers = exact[row.circuit_id]
        assert row.laps == laps
        bound = 2 if drivers < 20 else 0.1 * drivers
        assert abs(row.approx_drivers - drivers) <= bound
