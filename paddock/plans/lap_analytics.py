"""Analytics over lap times, pit stops and qualifying.

Lap times are the largest table (one row per driver per lap). Every job first
reduces it to current laps, one row per (race, driver, lap) from the latest
delivery. Windows are partitioned by (race, driver) or (race, lap): groups
bounded by one race however large the table grows. Per-circuit figures use
aggregations (partial, then final), never a window over a circuit, because one
circuit hosts about a tenth of all races.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.functions.columns import clock_to_ms
from paddock.operators.latest import (current_laps, current_qualifying, current_results,
                                      current_stops, tasks_for, with_race)
from paddock.sources.tables import job, load

ENTRY = ["raceId", "driverId"]


def _ids(*extra: str):
    return [F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), *extra]


# -- laps ---------------------------------------------------------------------

def fastest_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """The fastest lap of every race and who set it; tied laps all listed."""
    laps = current_laps(lap_times).where(F.col("milliseconds").isNotNull())
    best = F.min("milliseconds").over(Window.partitionBy("raceId"))
    return laps.withColumn("_best", best).where(F.col("milliseconds") == F.col("_best")).select(
        *_ids("lap", "milliseconds", "time"))


def driver_best_lap_per_race(lap_times: DataFrame) -> DataFrame:
    """Each driver's lap count, best lap time, its lap number and rank in the race."""
    laps = current_laps(lap_times)
    per = laps.groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("laps"),
        F.min("milliseconds").alias("best_ms"),
        F.min(F.when(F.col("milliseconds").isNotNull(), F.struct("milliseconds", "lap")))
        .getField("lap").alias("best_lap"))
    rank = F.rank().over(Window.partitionBy("raceId").orderBy(F.col("best_ms").asc_nulls_last()))
    return per.select(*_ids("laps", "best_ms", "best_lap"),
                      F.when(F.col("best_ms").isNotNull(), rank).alias("race_rank"))


def lap_time_stats_per_entry(lap_times: DataFrame) -> DataFrame:
    """Count, mean, median, spread and range of each driver's lap times in a race."""
    laps = current_laps(lap_times).where(F.col("milliseconds").isNotNull())
    ms = F.col("milliseconds")
    return laps.groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("laps"), F.avg(ms).alias("mean_ms"),
        F.median(ms).cast("double").alias("median_ms"), F.stddev_samp(ms).alias("stddev_ms"),
        F.min(ms).alias("min_ms"), F.max(ms).alias("max_ms"),
    ).select(*_ids("laps", "mean_ms", "median_ms", "stddev_ms", "min_ms", "max_ms"))


def laps_led(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Laps and races led (position 1) by each driver per season."""
    led = with_race(current_laps(lap_times), races, "year").where(F.col("position") == 1)
    return led.groupBy("year", "driverId").agg(
        F.count(F.lit(1)).alias("laps_led"), F.countDistinct("raceId").alias("races_led"),
    ).select(F.col("year").alias("race_year"), F.col("driverId").alias("driver_id"),
             "laps_led", "races_led")


def gap_to_leader_per_lap(lap_times: DataFrame) -> DataFrame:
    """Elapsed race time after every lap and the gap to the leader on that lap."""
    laps = current_laps(lap_times)
    upto = (Window.partitionBy(*ENTRY).orderBy("lap")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    elapsed = F.when(F.count_if(F.col("milliseconds").isNull()).over(upto) == 0,
                     F.sum(F.col("milliseconds").cast("long")).over(upto))
    with_elapsed = laps.withColumn("elapsed_ms", elapsed)
    leader = F.min("elapsed_ms").over(Window.partitionBy("raceId", "lap"))
    return with_elapsed.select(*_ids("lap", "elapsed_ms"),
                               (F.col("elapsed_ms") - leader).alias("gap_ms"))


def lap_position_changes(lap_times: DataFrame) -> DataFrame:
    """Places gained (positive) or lost on every lap versus the previous lap."""
    laps = current_laps(lap_times)
    w = Window.partitionBy(*ENTRY).orderBy("lap")
    prev = F.when(F.lag("lap").over(w) == F.col("lap") - 1, F.lag("position").over(w))
    out = laps.withColumn("previous_position", prev)
    return out.select(*_ids("lap", "position", "previous_position"),
                      (F.col("previous_position") - F.col("position")).alias("change"))


def lap_time_outliers(lap_times: DataFrame, factor: float = 1.5) -> DataFrame:
    """Laps slower than ``factor`` times the driver's median lap of that race."""
    laps = current_laps(lap_times).where(F.col("milliseconds").isNotNull())
    med = F.median("milliseconds").over(Window.partitionBy(*ENTRY)).cast("double")
    out = laps.withColumn("median_ms", med)
    return out.where(F.col("milliseconds") > factor * F.col("median_ms")).select(
        *_ids("lap", "milliseconds", "median_ms"),
        F.try_divide(F.col("milliseconds"), F.col("median_ms")).alias("ratio"))


def _laps_at_circuits(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    laps = with_race(current_laps(lap_times), races, "circuitId", "year")
    return laps.where(F.col("circuitId").isNotNull() & F.col("milliseconds").isNotNull())


def circuit_lap_records(lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """The all-time fastest race lap at each circuit and who set it (ties kept).

    The record per circuit is an aggregation; the laps equal to it are found by
    joining the (one row per circuit) records back.
    """
    laps = _laps_at_circuits(lap_times, races)
    records = laps.groupBy(F.col("circuitId").alias("circuit_id")).agg(
        F.min("milliseconds").alias("record_ms"))
    hit = laps.join(records, (F.col("circuitId") == F.col("circuit_id"))
                    & (F.col("milliseconds") == F.col("record_ms")))
    return hit.select("circuit_id", "record_ms",
                      F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                      F.col("driverId").alias("driver_id"), "lap")


def approx_lap_time_percentiles(lap_times: DataFrame, races: DataFrame,
                                accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile lap time per circuit.

    ``percentile_approx`` keeps a bounded sketch per group and merges partial
    sketches, so a circuit with many races costs no more memory than a small one.
    Rank error is at most ``1 / accuracy`` of the circuit's lap count.
    """
    laps = _laps_at_circuits(lap_times, races)
    pct = F.percentile_approx("milliseconds", [0.5, 0.9, 0.99], accuracy)
    agg = laps.groupBy("circuitId").agg(F.count(F.lit(1)).alias("laps"), pct.alias("p"))
    return agg.select(F.col("circuitId").alias("circuit_id"), "laps",
                      F.col("p")[0].cast("int").alias("p50_ms"),
                      F.col("p")[1].cast("int").alias("p90_ms"),
                      F.col("p")[2].cast("int").alias("p99_ms"))


def approx_distinct_drivers_per_circuit(lap_times: DataFrame, races: DataFrame,
                                        rsd: float = 0.01) -> DataFrame:
    """Lap rows and an approximate (HyperLogLog++) count of distinct drivers per circuit.

    Repeated rows leave the estimate unchanged because the sketch sees values,
    not rows.
    """
    laps = lap_times.select("raceId", "driverId").join(
        races.select("raceId", "circuitId"), "raceId").where(F.col("circuitId").isNotNull())
    return laps.groupBy("circuitId").agg(
        F.count(F.lit(1)).alias("laps"),
        F.approx_count_distinct("driverId", rsd).alias("approx_drivers"),
    ).withColumnRenamed("circuitId", "circuit_id")


# -- pit stops ----------------------------------------------------------------

def pit_stop_summary(pit_stops: DataFrame) -> DataFrame:
    """Count, total and longest stop time and first stop lap per driver and race."""
    stops = current_stops(pit_stops)
    return stops.groupBy(*ENTRY).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum(F.col("milliseconds").cast("long")).alias("total_ms"),
        F.max("milliseconds").alias("longest_ms"), F.min("lap").alias("first_stop_lap"),
    ).select(*_ids("stops", "total_ms", "longest_ms", "first_stop_lap"))


def fastest_pit_stops(pit_stops: DataFrame, top: int = 3) -> DataFrame:
    """The ``top`` fastest stops of every race, ties at the cut kept."""
    stops = current_stops(pit_stops).where(F.col("milliseconds").isNotNull())
    rank = F.rank().over(Window.partitionBy("raceId").orderBy("milliseconds"))
    return stops.withColumn("rank", rank).where(F.col("rank") <= top).select(
        *_ids("stop", "lap", "milliseconds", "rank"))


def _team_of_entry(results: DataFrame) -> DataFrame:
    """The least team id among a (race, driver)'s current results."""
    return (current_results(results).where(F.col("constructorId").isNotNull())
            .groupBy(*ENTRY).agg(F.min("constructorId").alias("constructorId")))


def team_pit_stop_season(pit_stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Stops, mean, median and fastest stop time per team and season."""
    stops = current_stops(pit_stops).where(F.col("milliseconds").isNotNull())
    stops = with_race(stops.join(_team_of_entry(results), ENTRY), races, "year")
    ms = F.col("milliseconds")
    return stops.groupBy("year", "constructorId").agg(
        F.count(F.lit(1)).alias("stops"), F.avg(ms).alias("mean_ms"),
        F.median(ms).cast("double").alias("median_ms"), F.min(ms).alias("fastest_ms"),
    ).select(F.col("year").alias("race_year"), F.col("constructorId").alias("constructor_id"),
             "stops", "mean_ms", "median_ms", "fastest_ms")


def pit_stop_position_effect(pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Position the lap before and the lap after each stop, and the change."""
    # Each stop asks for two laps, so one pass over the laps answers both.
    asked = current_stops(pit_stops).select(*ENTRY, "stop", F.col("lap").alias("pit_lap"),
                                            F.explode(F.array(F.lit(-1), F.lit(1))).alias("side"))
    asked = asked.withColumn("lap", F.col("pit_lap") + F.col("side"))
    laps = current_laps(lap_times).select(*ENTRY, "lap", "position")
    out = asked.join(laps, [*ENTRY, "lap"], "left").groupBy(*ENTRY, "stop").agg(
        F.max("pit_lap").alias("lap"),
        F.max(F.when(F.col("side") == -1, F.col("position"))).alias("position_before"),
        F.max(F.when(F.col("side") == 1, F.col("position"))).alias("position_after"))
    return out.select(*_ids("stop", "lap", "position_before", "position_after"),
                      (F.col("position_before") - F.col("position_after")).alias("change"))


def stint_summary(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Split each driver's race at its pit laps and summarise each stint.

    Laps and pit markers are merged into one sequence per (race, driver); a lap's
    stint is 1 + the number of distinct pit laps before it, so a pit lap ends
    its stint.
    """
    laps = current_laps(lap_times).select(*ENTRY, "lap", "milliseconds", F.lit(0).alias("pit"))
    pits = (pit_stops.where(F.col("lap").isNotNull()).select(*ENTRY, "lap").distinct()
            .select(*ENTRY, "lap", F.lit(None).cast("int").alias("milliseconds"),
                    F.lit(1).alias("pit")))
    seq = laps.unionByName(pits)
    w = (Window.partitionBy(*ENTRY).orderBy("lap", "pit")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    seq = seq.withColumn("stint", (1 + F.sum("pit").over(w) - F.col("pit")).cast("int"))
    return seq.where(F.col("pit") == 0).groupBy(*ENTRY, "stint").agg(
        F.min("lap").alias("first_lap"), F.max("lap").alias("last_lap"),
        F.count(F.lit(1)).alias("laps"), F.avg("milliseconds").alias("mean_ms"),
    ).select(*_ids("stint", "first_lap", "last_lap", "laps", "mean_ms"))


def on_track_passes(lap_times: DataFrame, pit_stops: DataFrame) -> DataFrame:
    """Who passed whom on every lap, without places that changed hands in the pits.

    A pass needs both drivers' positions on the lap and the one before, and no stop of
    either on those laps. Pairs meet only within one lap of one race, whose field is
    small, and only passes leave the join. Drivers who kept their place among the others on a lap
    are left out first, where :func:`current_laps` put them, so few laps are shuffled again.
    """
    laps = current_laps(lap_times).where(F.col("position").isNotNull() & F.col("driverId").isNotNull())
    w = Window.partitionBy(*ENTRY).orderBy("lap")
    moves = laps.select(*ENTRY, "lap", "position", F.lag("lap").over(w).alias("last"),
                        F.lag("position").over(w).alias("was")).where(F.col("last") == F.col("lap") - 1)
    field = Window.partitionBy("raceId", "lap").orderBy("was")
    moves = moves.select(
        "*", F.max("position").over(field.rowsBetween(Window.unboundedPreceding, -1)).alias("most_ahead"),
        F.min("position").over(field.rowsBetween(1, Window.unboundedFollowing)).alias("least_behind"),
    ).where("most_ahead > position OR least_behind < position")
    pitted = (current_stops(pit_stops).where(F.col("lap").isNotNull())
              .select(*ENTRY, F.explode(F.array("lap", F.col("lap") + 1)).alias("lap")).distinct())
    tasks = tasks_for(lap_times)
    if tasks:
        pitted = pitted.repartition(tasks, *ENTRY, "lap")
    racing = moves.join(pitted, [*ENTRY, "lap"], "left_anti").select("raceId", "lap", "driverId", "position", "was")
    if tasks:
        racing = racing.repartition(tasks, "raceId", "lap")
    a, b = racing.alias("a"), racing.alias("b")
    passed = a.join(b, F.expr("a.raceId = b.raceId AND a.lap = b.lap AND a.was > b.was AND a.position < b.position"))
    return passed.select(F.col("a.raceId").alias("race_id"), "a.lap", F.col("a.driverId").alias("passing_driver_id"),
                         F.col("b.driverId").alias("passed_driver_id"), "a.position")


# -- qualifying ----------------------------------------------------------------

def _session_times(qualifying: DataFrame) -> DataFrame:
    q = current_qualifying(qualifying)
    q = q.select("*", *[clock_to_ms(s).alias(f"{s}_ms") for s in ("q1", "q2", "q3")])
    return q.withColumn("best_ms", F.least("q1_ms", "q2_ms", "q3_ms"))


def qualifying_session_progression(qualifying: DataFrame) -> DataFrame:
    """One row per entry and knock-out session reached: time, rank and whether it advanced.

    An entry reaches a session if it has a time in it or in a later one; all reach the first.
    """
    entries = _session_times(qualifying).where(F.col("raceId").isNotNull())
    reached = F.when(F.col("q3_ms").isNotNull(), 3).when(F.col("q2_ms").isNotNull(), 2).otherwise(1)
    rows = entries.withColumn("reached", reached).select(
        "qualifyId", *ENTRY, "reached", F.posexplode(F.array("q1_ms", "q2_ms", "q3_ms")).alias("at", "time_ms"))
    rows = rows.withColumn("session", F.col("at") + 1).where(F.col("session") <= F.col("reached"))
    rank = F.rank().over(Window.partitionBy("raceId", "session").orderBy(F.col("time_ms").asc_nulls_last()))
    return rows.select(F.col("qualifyId").alias("qualify_id"), *_ids("session", F.col("time_ms").cast("int").alias("time_ms")),
                       F.when(F.col("time_ms").isNotNull(), rank).alias("session_rank"),
                       (F.col("session") < F.col("reached")).alias("advanced"))


def qualifying_best_time(qualifying: DataFrame) -> DataFrame:
    """Session times in milliseconds and the best of them per qualifying entry.

    On equal times the later session is named.
    """
    q = _session_times(qualifying)
    best = F.col("best_ms")
    session = (F.when(F.col("q3_ms") == best, "q3").when(F.col("q2_ms") == best, "q2")
               .when(F.col("q1_ms") == best, "q1"))
    return q.select(F.col("qualifyId").alias("qualify_id"), *_ids("q1_ms", "q2_ms", "q3_ms",
                                                                  "best_ms"),
                    session.alias("best_session"))


def qualifying_gap_to_pole(qualifying: DataFrame) -> DataFrame:
    """Each qualifier's gap to the fastest time of the race, absolute and in percent."""
    q = _session_times(qualifying).where(F.col("best_ms").isNotNull() & F.col("raceId").isNotNull())
    q = q.withColumn("pole_ms", F.min("best_ms").over(Window.partitionBy("raceId")))
    gap = F.col("best_ms") - F.col("pole_ms")
    return q.select(F.col("qualifyId").alias("qualify_id"), *_ids("best_ms", "pole_ms"),
                    gap.alias("gap_ms"), F.try_divide(100.0 * gap, F.col("pole_ms")).alias("gap_pct"))


def teammate_qualifying_battle(qualifying: DataFrame, races: DataFrame) -> DataFrame:
    """How often each of two teammates out-qualified the other, per season."""
    q = with_race(current_qualifying(qualifying), races, "year").where(
        F.col("driverId").isNotNull() & F.col("constructorId").isNotNull()
        & F.col("position").isNotNull())
    entry = q.groupBy("year", "raceId", "constructorId", "driverId").agg(
        F.min("position").alias("pos"))
    a, b = entry.alias("a"), entry.alias("b")
    pairs = a.join(b, (F.col("a.raceId") == F.col("b.raceId"))
                   & (F.col("a.constructorId") == F.col("b.constructorId"))
                   & (F.col("a.driverId") < F.col("b.driverId")))
    return pairs.groupBy(
        F.col("a.year").alias("race_year"), F.col("a.constructorId").alias("constructor_id"),
        F.col("a.driverId").alias("driver_a"), F.col("b.driverId").alias("driver_b"),
    ).agg(F.count(F.lit(1)).alias("sessions"),
          F.count_if(F.col("a.pos") < F.col("b.pos")).alias("a_ahead"),
          F.count_if(F.col("b.pos") < F.col("a.pos")).alias("b_ahead"))


def grid_penalties(results: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Entries whose starting grid differs from their qualifying position."""
    grid = current_results(results).groupBy(*ENTRY).agg(F.min("grid").alias("grid"))
    qpos = current_qualifying(qualifying).groupBy(*ENTRY).agg(
        F.min("position").alias("qualifying_position"))
    both = qpos.join(grid, ENTRY).where(
        F.col("grid").isNotNull() & F.col("qualifying_position").isNotNull()
        & (F.col("grid") != F.col("qualifying_position")))
    return both.select(*_ids("qualifying_position", "grid"),
                       (F.col("grid") - F.col("qualifying_position")).alias("grid_drop"),
                       (F.col("grid") == 0).alias("pit_lane_start"))


def race_summary(races: DataFrame, results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Entrants, finishers, winner, pole sitter and fastest lap of every race."""
    res = current_results(results).groupBy("raceId").agg(
        F.count(F.lit(1)).alias("entrants"),
        F.count("position").alias("finishers"),
        F.min(F.when(F.col("position") == 1, F.col("driverId"))).alias("winner_driver_id"),
        F.min(F.when(F.col("grid") == 1, F.col("driverId"))).alias("pole_driver_id"))
    laps = current_laps(lap_times).groupBy("raceId").agg(
        F.min("milliseconds").alias("fastest_lap_ms"), F.count(F.lit(1)).alias("laps_recorded"))
    out = races.select("raceId", "year", "name").join(res, "raceId", "left").join(laps, "raceId", "left")
    return out.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
        F.col("name").alias("race_name"),
        F.coalesce("entrants", F.lit(0)).alias("entrants"),
        F.coalesce("finishers", F.lit(0)).alias("finishers"),
        "winner_driver_id", "pole_driver_id", "fastest_lap_ms",
        F.coalesce("laps_recorded", F.lit(0)).alias("laps_recorded"))


def race_time_reconciliation(results: DataFrame, lap_times: DataFrame) -> DataFrame:
    """Compare each timed result's race time with the sum of its lap times."""
    res = current_results(results).where(F.col("milliseconds").isNotNull())
    laps = current_laps(lap_times).groupBy(*ENTRY).agg(
        F.sum(F.col("milliseconds").cast("long")).alias("lap_ms_sum"),
        F.count(F.lit(1)).alias("laps_counted"),
        F.count_if(F.col("milliseconds").isNull()).alias("missing_ms_laps"))
    out = res.join(laps, ENTRY, "left").select(
        F.col("resultId").alias("result_id"), *_ids(), F.col("milliseconds").alias("result_ms"),
        F.col("laps").alias("result_laps"), "lap_ms_sum",
        F.coalesce("laps_counted", F.lit(0)).alias("laps_counted"),
        F.coalesce("missing_ms_laps", F.lit(0)).alias("missing_ms_laps"))
    matches = ((F.col("lap_ms_sum") == F.col("result_ms"))
               & (F.col("laps_counted") == F.col("result_laps"))
               & (F.col("missing_ms_laps") == 0))
    return out.withColumn("matches", F.coalesce(matches, F.lit(False)))


# -- jobs over captured raw tables ---------------------------------------------



on_track_passes_job = job(on_track_passes, "lap_times", "pit_stops")
qualifying_session_progression_job = job(qualifying_session_progression, "qualifying")
fastest_lap_per_race_job = job(fastest_lap_per_race, "lap_times")
driver_best_lap_per_race_job = job(driver_best_lap_per_race, "lap_times")
lap_time_stats_per_entry_job = job(lap_time_stats_per_entry, "lap_times")
laps_led_job = job(laps_led, "lap_times", "races")
gap_to_leader_per_lap_job = job(gap_to_leader_per_lap, "lap_times")
lap_position_changes_job = job(lap_position_changes, "lap_times")
lap_time_outliers_job = job(lap_time_outliers, "lap_times")
circuit_lap_records_job = job(circuit_lap_records, "lap_times", "races")
approx_lap_time_percentiles_job = job(approx_lap_time_percentiles, "lap_times", "races")
approx_distinct_drivers_per_circuit_job = job(approx_distinct_drivers_per_circuit, "lap_times", "races")
pit_stop_summary_job = job(pit_stop_summary, "pit_stops")
fastest_pit_stops_job = job(fastest_pit_stops, "pit_stops")
team_pit_stop_season_job = job(team_pit_stop_season, "pit_stops", "results", "races")
pit_stop_position_effect_job = job(pit_stop_position_effect, "pit_stops", "lap_times")
stint_summary_job = job(stint_summary, "lap_times", "pit_stops")
qualifying_best_time_job = job(qualifying_best_time, "qualifying")
qualifying_gap_to_pole_job = job(qualifying_gap_to_pole, "qualifying")
teammate_qualifying_battle_job = job(teammate_qualifying_battle, "qualifying", "races")
grid_penalties_job = job(grid_penalties, "results", "qualifying")
race_summary_job = job(race_summary, "races", "results", "lap_times")
race_time_reconciliation_job = job(race_time_reconciliation, "results", "lap_times")
