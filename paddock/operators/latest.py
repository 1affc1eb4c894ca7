"""Current rows of re-delivered data.

Fact tables arrive in dated deliveries; a key may be delivered again later, as an
identical copy or as a correction. The current row of a key is its row from the
greatest ``file_date``; copies inside one delivery are identical, so one of them
stands for all.

Implemented as ``row_number() == 1`` over the key, which Spark turns into a
window-group limit: a partial top-1 runs before the shuffle, so repeated keys
are collapsed map-side and only one row per key per task crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RESULT_KEY = ("resultId",)
LAP_KEY = ("raceId", "driverId", "lap")
STOP_KEY = ("raceId", "driverId", "stop")
QUALIFYING_KEY = ("qualifyId",)
#: Rows that one task sorts, however large the table.
ROWS_PER_TASK = 250_000


def latest_rows(df: DataFrame, keys: tuple[str, ...] | list[str], version: str = "file_date") -> DataFrame:
    """One row per key: the row with the greatest ``version``."""
    w = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def tasks_for(table: DataFrame) -> int | None:
    """How many tasks a large table's rows need; None if one for each core is enough.

    Lap rows shrink to some ten bytes in a shuffle. Adaptive execution goes by these bytes and would
    give a task millions of rows to sort, so a large table's partitions are counted by rows.
    """
    tasks = -(-table.count() // ROWS_PER_TASK)
    return tasks if tasks > table.sparkSession.sparkContext.defaultParallelism else None


def _by_race(table: DataFrame) -> DataFrame:
    tasks = tasks_for(table)
    return table.repartition(tasks, "raceId") if tasks else table.repartition("raceId")


def current_results(results: DataFrame) -> DataFrame:
    """Per resultId, its row from the latest delivery."""
    return latest_rows(results, RESULT_KEY)


def current_laps(lap_times: DataFrame) -> DataFrame:
    """Per (race, driver, lap), its row from the latest delivery.

    Lap rows are hash-partitioned by race first. That one shuffle satisfies the
    deduplication and every later window or aggregation keyed by race, by race
    and driver, or by race and lap, so lap jobs shuffle the lap table once. A
    race is a bounded group (its drivers times its laps), so no partition grows
    with the hot driver or the hot circuit.
    """
    return latest_rows(_by_race(lap_times), LAP_KEY)


def current_stops(pit_stops: DataFrame) -> DataFrame:
    """Per (race, driver, stop number), its row from the latest delivery; rows are
    partitioned by race first, as lap rows are (see :func:`current_laps`)."""
    return latest_rows(_by_race(pit_stops), STOP_KEY)


def current_qualifying(qualifying: DataFrame) -> DataFrame:
    """Per qualifyId, its row from the latest delivery."""
    return latest_rows(qualifying, QUALIFYING_KEY)


def with_race(df: DataFrame, races: DataFrame, *race_columns: str) -> DataFrame:
    """Keep rows whose raceId matches a race, adding the named race columns.

    ``raceId`` is unique in races, so this never multiplies rows.
    """
    cols = [F.col("raceId")] + [F.col(c) for c in race_columns]
    return df.join(races.select(*cols), "raceId", "inner")
