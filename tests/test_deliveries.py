"""Incremental loads and standings over deliveries that arrive late or are corrected.
All rows are made up for the test."""

import json
import os

import pytest

from paddock.plans import incremental as inc
from paddock.session import new_run_dir
from paddock.sources import readers


def deliver(root: str, date: str, *rows: dict) -> None:
    """One results delivery in a plain dated folder."""
    os.makedirs(f"{root}/{date}", exist_ok=True)
    with open(f"{root}/{date}/results.json", "w") as file:
        file.writelines(json.dumps({"constructorId": 1, "driverId": 1, "position": 1} | row) + "\n" for row in rows)


def points(spark, table) -> dict:
    return {r.result_id: r.points for r in inc.current(spark, table).collect()}


def test_late_and_repeated_deliveries_are_merged(spark, scratch):
    table = inc.results_table(new_run_dir(spark, "late"))
    deliver(scratch, "2024-01-14", {"resultId": 1, "raceId": 1, "points": 25.0})
    assert inc.apply_deliveries(spark, table, scratch) == ["2024-01-14"]
    deliver(scratch, "2024-01-07", {"resultId": 1, "raceId": 1, "points": 18.0}, {"resultId": 2, "raceId": 1, "points": 15.0})
    assert inc.apply_deliveries(spark, table, scratch) == ["2024-01-07"]
    assert points(spark, table) == {1: 25.0, 2: 15.0}
    deliver(scratch, "2024-01-10", {"resultId": 2, "raceId": 1, "points": 12.0}, {"resultId": 3, "raceId": 1, "points": 10.0})
    assert inc.apply_deliveries(spark, table, scratch) == ["2024-01-10"]
    deliver(scratch, "2024-01-14", {"resultId": 1, "raceId": 1, "points": 24.0})
    inc.apply_deliveries(spark, table, scratch, ["2024-01-14"])
    assert points(spark, table) == {1: 24.0, 2: 12.0, 3: 10.0}


@pytest.fixture()
def masters(spark):
    races = spark.createDataFrame(
        [(1, 2001, "A", 1), (2, 2002, "B", 1), (3, None, "C", 1)], "race_id long, race_year int, name string, circuit_id long").selectExpr(
        "*", "1 round", "date'2001-01-01' date", "timestamp'2001-01-01' race_timestamp")
    circuits = spark.createDataFrame([(1, "Ring", "Town")], "circuit_id long, name string, location string")
    drivers = spark.createDataFrame([(1, "Ann Other", 7, "X")], "driver_id long, name string, number int, nationality string")
    teams = spark.createDataFrame([(1, "Team")], "constructor_id long, name string")
    return races, circuits, drivers, teams


def test_standings_follow_a_stop_and_a_moved_result(spark, scratch, masters):
    root = new_run_dir(spark, "standings")
    results, standings = inc.results_table(f"{root}/results"), f"{root}/standings"
    deliver(scratch, "2024-01-07", {"resultId": 1, "raceId": 1, "points": 25.0})
    # The first run stops after the results were loaded.
    inc.apply_deliveries(spark, results, scratch)
    assert inc.refresh_standings(spark, results, standings, *masters, scratch) == [2001]
    assert inc.refresh_standings(spark, results, standings, *masters, scratch) == []
    deliver(scratch, "2024-01-14", {"resultId": 1, "raceId": 2, "points": 25.0})
    assert sorted(inc.refresh_standings(spark, results, standings, *masters, scratch)) == [2001, 2002]
    assert [(r.race_year, r.wins) for r in spark.read.parquet(standings).collect()] == [(2002, 1)]
    # An unchanged copy rewrites nothing; a race without a season has standings of its own.
    deliver(scratch, "2024-01-21", {"resultId": 1, "raceId": 2, "points": 25.0})
    deliver(scratch, "2024-01-28", {"resultId": 2, "raceId": 3, "points": 18.0})
    assert inc.refresh_standings(spark, results, standings, *masters, scratch) == [None]
    assert {(r.race_year, r.total_points) for r in spark.read.parquet(standings).collect()} == {(2002, 25.0), (None, 18.0)}


def test_pending_deliveries_change_the_standings_in_turn_with_few_jobs_each(spark, scratch, masters):
    root = new_run_dir(spark, "in-turn")
    results, standings = inc.results_table(f"{root}/results"), f"{root}/standings"
    deliver(scratch, "2024-01-20", {"resultId": 1, "raceId": 1, "points": 25.0})
    assert inc.refresh_standings(spark, results, standings, *masters, scratch) == [2001]
    # Late ones: an older version of a known result, then a result that moves from one season to the other.
    deliver(scratch, "2024-01-01", {"resultId": 1, "raceId": 2, "points": 1.0}, {"resultId": 2, "raceId": 2, "points": 18.0})
    for day in range(2, 12):
        deliver(scratch, f"2024-01-{day:02}", {"resultId": 2, "raceId": 1 + day % 2, "points": float(day)})
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("in-turn", "standings")
    assert sorted(inc.refresh_standings(spark, results, standings, *masters, scratch)) == [2001, 2002]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs.getJobIdsForGroup("in-turn")) < 11 * 8
    assert [(r.race_year, r.total_points, r.wins) for r in spark.read.parquet(standings).orderBy("race_year").collect()] == [
        (2001, 25.0, 1), (2002, 11.0, 1)]


def test_both_dated_layouts(spark, scratch):
    for folder in ("a/2024-01-07", "b/file_date=2024-01-07"):
        os.makedirs(f"{scratch}/{folder}")
        with open(f"{scratch}/{folder}/x.json", "w") as file:
            file.write("{}\n")
    assert readers.dated_delivery_path(spark, f"{scratch}/a", "2024-01-07").endswith("a/2024-01-07")
    assert readers.dated_delivery_path(spark, f"{scratch}/b", "2024-01-07").endswith("b/file_date=2024-01-07")


def test_a_delivery_is_stored_without_a_shuffle_and_its_copies_count_once(spark, scratch):
    table = inc.results_table(new_run_dir(spark, "copies"))
    deliver(scratch, "2024-01-07", *[{"resultId": 1, "raceId": 1, "points": 25.0}] * 3)
    folders = readers.delivery_folders(spark, scratch)
    assert inc.apply_deliveries(spark, table, scratch, folders=folders) == ["2024-01-07"]
    assert inc.delivered_rows(spark, table).count() == 3
    assert [tuple(r) for r in inc.current(spark, table).select("result_id", "points", "file_date").collect()] == [(1, 25.0, "2024-01-07")]
