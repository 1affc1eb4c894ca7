"""Large lap tables are dealt out by their rows, so that a task's memory doesn't follow the table."""

from random import Random

from paddock.operators import latest
from paddock.plans.lap_analytics import on_track_passes


def test_lap_partitions_follow_the_rows(spark, monkeypatch):
    # Made-up races of four drivers who take turns in front.
    laps = spark.range(40 * 4 * 6).selectExpr(
        "id div 24 AS raceId", "id div 6 % 4 AS driverId", "CAST(id % 6 + 1 AS int) AS lap",
        "CAST((id div 6 + id) % 4 + 1 AS int) AS position", "CAST(90000 + id AS int) AS milliseconds", "'2024-01-01' AS file_date")
    stops = spark.range(40).selectExpr("id AS raceId", "1L AS driverId", "1 AS stop", "3 AS lap", "'2024-01-01' AS file_date")
    few, passes = latest.current_laps(laps), sorted(on_track_passes(laps, stops).collect())
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 48)
    many = latest.current_laps(laps)
    assert many.rdd.getNumPartitions() == 20
    assert passes and sorted(many.collect()) == sorted(few.collect())
    spread = on_track_passes(laps, stops)
    assert spread.rdd.getNumPartitions() == 20 and sorted(spread.collect()) == passes


def test_passes_on_odd_rows_shuffle_few_laps_again(spark, monkeypatch):
    # Made-up laps: unknown ids, laps and places, shared places, gaps, copies and corrections.
    day, rng = ("2024-01-07", "2024-01-14"), Random(7)
    rows = [(race, driver, lap, rng.choice([1, 2, 3, 4, 5, None]), day[rng.random() < 0.2])
            for race in (*range(12), None) for driver in (1, 2, 3, 4, 5, None) for lap in (1, 2, 3, 4, 6, None) if rng.random() < 0.9]
    rows += [(r, d, n, 3, day[1]) for r, d, n, _, date in rows[::9] if date == day[0]] + rows[::10]
    halts = [(race, driver, stop, rng.choice([1, 2, 3, 5, None]), day[0]) for race in (*range(12), None) for driver in (1, 3, None) for stop in (1, 2)
             if rng.random() < 0.5]
    laps = spark.createDataFrame(sorted({*rows}, key=str) * 2, "raceId long, driverId long, lap int, position int, file_date string")
    stops = spark.createDataFrame(halts, "raceId long, driverId long, stop int, lap int, file_date string")

    place = {}
    for race, driver, lap, position, _ in sorted(rows, key=lambda row: row[4]):
        place[race, driver, lap] = position
    halted = {(race, driver, lap + after) for race, driver, _, lap, _ in halts if lap for after in (0, 1)}
    known = [(*key, now, place.get((*key[:2], key[2] - 1))) for key, now in place.items() if None not in key and now and key not in halted]
    expected = sorted((race, lap, a, b, now) for race, a, lap, now, was in known for other, b, at, then, before in known
                      if (race, lap) == (other, at) and was and before and was > before and now < then)

    assert expected and sorted(map(tuple, on_track_passes(laps, stops).collect())) == expected
    monkeypatch.setattr(latest, "ROWS_PER_TASK", 100)
    large = on_track_passes(laps, stops)
    assert sorted(map(tuple, large.collect())) == expected
    # Either side of the pairs shuffles the laps by race, and what its filter leaves twice more; the stops take two.
    plan = large._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 2 * 5
