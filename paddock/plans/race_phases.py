"""Phases of steady pace in every race, and which of them were slow."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.latest import current_laps
from paddock.sources.tables import job

#: What another phase has to save in squared deviations from its mean pace.
PHASE_COST = 0.1
#: Pace, relative to the race's median lap, above which a phase is slow.
SLOW_PACE = 1.1


def best_split(pace: np.ndarray, phase_cost: float = PHASE_COST) -> list[int]:
    """Starts of the phases with the least sum of squared deviations plus cost per phase.

    The best split of the first n laps ends in some phase, before which stands a best split of fewer laps.
    """
    sums, squares = (np.concatenate(([0.0], np.cumsum(values))) for values in (pace, pace * pace))
    best, start = np.zeros(len(pace) + 1), np.zeros(len(pace) + 1, int)
    for end in range(1, len(pace) + 1):
        laps = end - np.arange(end)
        deviation = squares[end] - squares[:end] - (sums[end] - sums[:end]) ** 2 / laps
        total = best[:end] + deviation + phase_cost
        start[end] = np.argmin(total)
        best[end] = total[start[end]]
    starts, end = [], len(pace)
    while end:
        end = start[end]
        starts.append(int(end))
    return starts[::-1]


def slow_race_phases(lap_times: DataFrame) -> DataFrame:
    """The phases of every race: first and last lap, number of laps, mean pace and whether it was slow.

    A lap's pace is the median time of all drivers on it over the median of the race's laps. A race's paces
    are one short array, whatever the number of its drivers.
    """
    laps = current_laps(lap_times).where("milliseconds > 0").groupBy("raceId", "lap").agg(F.median("milliseconds").alias("time"))
    races = laps.groupBy("raceId").agg(F.sort_array(F.collect_list(F.struct("lap", "time"))).alias("laps"), F.median("time").alias("usual")) \
        .select(F.col("raceId").alias("race_id"), F.col("laps.lap").alias("numbers"),
                F.transform("laps", lambda lap: lap["time"] / F.col("usual")).alias("pace"))

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for race, numbers, pace in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                starts = best_split(np.array(pace))
                for first, end in zip(starts, [*starts[1:], len(pace)], strict=True):
                    mean = float(np.mean(pace[first:end]))
                    rows.append((race, numbers[first], numbers[end - 1], end - first, mean, mean > SLOW_PACE))
            if rows:
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64(), pa.bool_())
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                                                 names=["race_id", "first_lap", "last_lap", "laps", "pace", "slow"])

    return races.mapInArrow(split, "race_id long, first_lap int, last_lap int, laps long, pace double, slow boolean")


slow_race_phases_job = job(slow_race_phases, "lap_times")
