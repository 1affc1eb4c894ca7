"""Driver skill against a dense solution of the same least-squares problem."""

import random

import numpy as np

from paddock.plans.skill import additive_effects, entry_scores


def test_effects_equal_the_dense_solution(spark):
    rng = random.Random(4)
    rows = [(rng.randrange(12) if i % 3 else 0, f"car {rng.randrange(9)}", rng.random() - 0.5) for i in range(300)]
    left, right = np.eye(21), np.zeros(21)
    for driver, car, score in rows:
        entry = np.zeros(21)
        entry[[driver, 12 + int(car[4:])]] = 1
        left += np.outer(entry, entry)
        right += score * entry
    expected = np.linalg.solve(left, right)
    found = additive_effects(spark.createDataFrame(rows, "driver long, car string, score double")).collect()
    assert len(found) == 12
    for row in found:
        assert abs(row["effect"] - expected[row["driver"]]) < 1e-8
        assert row["entries"] == sum(driver == row["driver"] for driver, _, _ in rows)


def test_scores_are_shares_of_the_others_beaten(spark):
    entries = [(1, 1, 10, 100, 1), (2, 1, 11, 100, 2), (3, 1, 12, 101, 2), (4, 1, 13, 101, 4), (5, 2, 10, 100, 1), (6, 1, None, 100, 3)]
    results = spark.createDataFrame([(*e, "2024-01-07") for e in entries] * 2,
                                    "resultId long, raceId long, driverId long, constructorId long, positionOrder int, file_date string")
    races = spark.createDataFrame([(1, None), (2, 2020)], "raceId long, year int")
    found = {r["driver"]: round(r["score"], 6) for r in entry_scores(results, races).collect()}
    assert found == {10: 0.5, 11: 0.0, 12: 0.0, 13: -0.5}
    assert additive_effects(entry_scores(results.limit(0), races)).count() == 0
