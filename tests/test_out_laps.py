"""Out-laps after pit stops, joined from two streams over several runs."""

import json
import os

from paddock.session import new_run_dir
from paddock.streaming.jobs import pit_stop_out_laps


def deliver(root, date, stops=(), laps=()):
    """One delivery: stops as (driver, stop, lap, ms) and laps as (driver, lap, ms), all of race 1."""
    for name, lines in (
            ("pit_stops", [json.dumps({"raceId": 1, "driverId": d, "stop": s, "lap": lap, "milliseconds": ms})
                           for d, s, lap, ms in stops]),
            ("lap_times", [f"1,{d},{lap},1,,{'' if ms is None else ms}" for d, lap, ms in laps])):
        folder = f"{root}/{name}/file_date={date}"
        os.makedirs(folder)
        with open(f"{folder}/part.txt", "w") as file:
            file.write("\n".join(lines))


def test_records_meet_once_whichever_comes_first(spark, scratch):
    work = new_run_dir(spark, "out-laps")

    def run():
        rows = [tuple(r) for r in pit_stop_out_laps(spark, f"{scratch}/pit_stops", f"{scratch}/lap_times", work).collect()]
        return sorted(rows)

    deliver(scratch, "2021-03-01", stops=[(7, "1", 5, 21000), (7, "2", None, 9), (8, "1", 3, None), (9, "1", 4, 50)],
            laps=[(8, 4, 91000), (7, 5, 88000)])
    assert run() == [(1, 8, "1", 3, None, 91000, "2021-03-01")]
    # The lap that driver 7's stop waits for, in two deliveries at once; a stop's later copy names another lap.
    deliver(scratch, "2021-03-09", laps=[(7, 6, 95000)], stops=[(9, "1", 8, 1)])
    deliver(scratch, "2021-03-08", laps=[(7, 6, None), (9, 9, 1)], stops=[(7, "3", 5, 30000), (8, "1", 3, 77)])
    expected = [(1, 7, "1", 5, 21000, None, "2021-03-08"), (1, 7, "3", 5, 30000, None, "2021-03-08"),
                (1, 8, "1", 3, None, 91000, "2021-03-01")]
    assert run() == expected
    assert run() == expected  # nothing new has arrived


def test_batches_remember_by_their_files_alone(spark, scratch):
    """However many laps have arrived, no state store holds them between batches."""
    work = new_run_dir(spark, "out-laps-files")
    deliver(scratch, "2021-03-01", stops=[(7, "1", 5, 21000)], laps=[(7, 6, 88000)])
    assert pit_stop_out_laps(spark, f"{scratch}/pit_stops", f"{scratch}/lap_times", work).count() == 1
    assert not os.path.exists(f"{work}/checkpoint/state")
