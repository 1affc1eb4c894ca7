"""Loads of dated deliveries and of damaged files, over small made-up results."""

import json
import os

from paddock.plans.damaged import judged_lines, load_damaged
from paddock.plans.ingest import RESULTS


def deliver(root: str, date: str, *rows: dict) -> None:
    os.makedirs(f"{root}/{date}")
    with open(f"{root}/{date}/results.json", "w", encoding="utf-8") as file:
        file.writelines(json.dumps({"raceId": 1, "driverId": 1} | row) + "\n" for row in rows)


def test_damaged_lines_are_set_aside(spark, scratch):
    # Deliberately damaged input.
    lines = ['{"resultId": 1, "points": 2.5, "time": "a\\nb"}', '{"resultId": 2, "poi', '{"resultId": 3, "points": "n/a"}', "[1]", "7",
             "", '{"resultId": null}', '{"resultId": 4, "laps": 1.5}', "{}"]
    os.makedirs(f"{scratch}/raw/2024-01-07")
    with open(f"{scratch}/raw/2024-01-07/results.json", "w", encoding="utf-8") as file:
        file.write("\n".join(lines) + "\n")
    found = {r["value"]: r["outcome"] for r in judged_lines(spark, RESULTS, f"{scratch}/raw").collect()}
    assert [found[line] for line in lines] == ["loaded", "unreadable", "wrong_type", "unreadable", "unreadable", "unreadable",
                                               "loaded", "wrong_type", "loaded"]
    counts = load_damaged(spark, RESULTS, f"{scratch}/raw", f"{scratch}/silver", f"{scratch}/quarantine")
    assert {tuple(r) for r in counts.collect()} == {("2024-01-07", "loaded", 3), ("2024-01-07", "unreadable", 4), ("2024-01-07", "wrong_type", 2)}
    assert {r["line"] for r in spark.read.parquet(f"{scratch}/quarantine").where("reason = 'wrong_type'").collect()} == {lines[2], lines[7]}
    assert {(r["result_id"], r["time"]) for r in spark.read.parquet(f"{scratch}/silver").collect()} == {(1, "a\nb"), (None, None)}
