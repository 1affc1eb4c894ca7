"""Keyed tables kept by streams, over made-up laps that arrive in several runs."""

import os

import pytest

from paddock.session import new_run_dir
from paddock.streaming import jobs


def deliver(root, date, *laps):
    """One delivery of laps as (driver, lap, position, ms), all of race 1."""
    os.makedirs(f"{root}/{date}")
    with open(f"{root}/{date}/laps.csv", "w") as file:
        file.writelines(f"1,{driver},{lap},{position},,{ms}\n" for driver, lap, position, ms in laps)


@pytest.mark.parametrize("job,first,second", [
    (jobs.lap_times_first_arrival, {(7, 1, 3, 90)}, {(7, 1, 3, 90), (7, 2, 1, 80)}),
    (jobs.live_race_positions, {(7, 1, 3, 90)}, {(7, 2, 1, 175)}),
])
def test_rows_of_earlier_runs_are_known_without_a_state_store(spark, scratch, job, first, second):
    work = new_run_dir(spark, "keyed")
    columns = ("driver_id", "lap", "position", "milliseconds") if job is jobs.lap_times_first_arrival else (
        "driver_id", "last_lap", "position", "elapsed_ms")
    deliver(scratch, "2021-03-08", (7, 1, 3, 90), (7, 1, 3, 90))
    assert {tuple(r) for r in job(spark, scratch, work).select(*columns).collect()} == first
    deliver(scratch, "2021-03-15", (7, 1, 2, 95), (7, 2, 1, 80))
    deliver(scratch, "2021-03-01", (7, 1, 9, 99))
    assert {tuple(r) for r in job(spark, scratch, work).select(*columns).collect()} == second
    assert not os.path.exists(f"{work}/checkpoint/state")
