"""The split of a race into phases against an exhaustive search."""

import itertools
import random

import numpy as np

from paddock.plans.race_phases import PHASE_COST, best_split, slow_race_phases


def cost(pace: list, starts: list) -> float:
    parts = [pace[a:b] for a, b in zip(starts, [*starts[1:], len(pace)], strict=True)]
    return sum(sum((p - sum(part) / len(part)) ** 2 for p in part) + PHASE_COST for part in parts)


def test_no_split_is_better():
    rng = random.Random(8)
    for size in [1, 2, 5, 9] * 10:
        pace = [rng.choice([1.0, 1.4, 2.5]) + rng.random() / 5 for _ in range(size)]
        splits = [[0, *inner] for n in range(size) for inner in itertools.combinations(range(1, size), n)]
        assert abs(cost(pace, best_split(np.array(pace))) - min(cost(pace, s) for s in splits)) < 1e-9


def test_a_safety_car_phase(spark):
    laps = [(1, driver, lap, (150 if 4 <= lap <= 6 else 90) * 1000 + driver, "2024-01-07") for driver in range(3) for lap in range(1, 12) if lap != 8]
    laps += [(1, 0, 2, 5, "2024-01-01"), (1, 5, 99, None, "2024-01-07"), (2, 0, 3, 90_000, "2024-01-07")]
    table = spark.createDataFrame(laps, "raceId long, driverId long, lap int, milliseconds int, file_date string")
    found = sorted(tuple(r)[:4] + (r["slow"],) for r in slow_race_phases(table).collect())
    assert found == [(1, 1, 3, 3, False), (1, 4, 6, 3, True), (1, 7, 11, 4, False), (2, 3, 3, 1, False)]
    assert slow_race_phases(table.limit(0)).count() == 0
