"""Pit-stop strategy: teammates who met in the pits, and stop timings that recur at a circuit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.latest import STOP_KEY, current_results, current_stops, latest_rows
from paddock.sources.tables import job

#: Width of the time bins in which stops are matched: most stops lie in one or two.
BIN_MS = 60_000
#: Parts into which a race is divided for stop timings.
PARTS = 10
#: A pattern is common if at least this share of a circuit's entries, and two of them, follow it.
COMMON_SHARE = 10


def pit_lane_overlaps(pit_stops: DataFrame, results: DataFrame) -> DataFrame:
    """Pairs of stops by two drivers of one team in one race that were in the pits at the same time.

    Stops are matched by race, team and time bin, and a pair is kept in the first bin that both touch. So no
    stop is compared with those of other teams or of other parts of the race. Stops without a team, a valid clock
    time or a duration are left out.
    """
    teams = current_results(results).where("constructorId IS NOT NULL").groupBy("raceId", "driverId").agg(F.min("constructorId").alias("team"))
    clock = F.when(F.col("time").rlike(r"\A([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"), F.split("time", ":"))
    begin = (clock[0].cast("long") * 3600 + clock[1].cast("long") * 60 + clock[2].cast("long")) * 1000
    stops = (current_stops(pit_stops).join(teams, ["raceId", "driverId"]).where("milliseconds > 0")
             .select("raceId", "team", "driverId", "stop", begin.alias("begin"), (begin + F.col("milliseconds")).alias("end")).where("begin IS NOT NULL")
             .withColumn("bin", F.explode(F.sequence(F.floor(F.col("begin") / BIN_MS), F.floor((F.col("end") - 1) / BIN_MS)))))
    first, second = stops.alias("a"), stops.alias("b")
    pairs = first.join(second, ["raceId", "team", "bin"]).where(
        "struct(a.begin, a.driverId) < struct(b.begin, b.driverId) AND a.driverId != b.driverId AND b.begin < a.end "
        f"AND bin = floor(b.begin / {BIN_MS})")
    return pairs.select(F.col("raceId").alias("race_id"), F.col("team").alias("constructor_id"), F.col("a.driverId").alias("first_driver_id"),
                        F.col("a.stop").alias("first_stop"), F.col("b.driverId").alias("second_driver_id"), F.col("b.stop").alias("second_stop"),
                        (F.least("a.end", "b.end") - F.col("b.begin")).alias("overlap_ms"))


def common_stop_patterns(pit_stops: DataFrame, lap_times: DataFrame, races: DataFrame) -> DataFrame:
    """Sets of race tenths in which many entries at a circuit stopped, whatever their other stops.

    An entry's tenths are a number of ten bits. Entries are counted per circuit and number first, at most
    a thousand rows a circuit, and only these counts are passed on to the subsets.
    """
    laps = lap_times.select("raceId", "lap").unionByName(pit_stops.select("raceId", "lap"))
    lengths = laps.groupBy("raceId").agg(F.max("lap").alias("length"))
    stops = latest_rows(pit_stops, STOP_KEY).where("lap > 0").join(races.select("raceId", "circuitId"), "raceId").join(lengths, "raceId")
    tenth = F.floor(PARTS * (F.col("lap") - 1) / F.col("length")).cast("int")
    entries = stops.withColumn("tenth", tenth).groupBy("circuitId", "raceId", "driverId").agg(
        F.bit_or(F.expr("shiftleft(1, tenth)")).alias("tenths"))
    counts = entries.groupBy("circuitId", "tenths").agg(F.count("*").alias("entries"))
    subsets = F.expr("filter(sequence(1, tenths), part -> part & tenths = part)")
    # The empty pattern, 0, is followed by all entries and carries their number.
    followed = counts.select("circuitId", "entries", F.explode(F.concat(F.array(F.lit(0)), subsets)).alias("part")) \
        .groupBy("circuitId", "part").agg(F.sum("entries").alias("entries"))
    totals = followed.where("part = 0").select(F.col("circuitId").alias("circuit"), F.col("entries").alias("all"))
    names = F.expr(f"array_join(filter(sequence(0, {PARTS - 1}), i -> shiftright(part, i) & 1 = 1), ',')")
    return (followed.where("part > 0").join(totals, F.expr("circuitId <=> circuit"))
            .where((F.col("entries") * COMMON_SHARE >= F.col("all")) & (F.col("entries") >= 2))
            .select(F.col("circuitId").alias("circuit_id"), names.alias("pattern"), "entries", (F.col("entries") / F.col("all")).alias("share")))


pit_lane_overlaps_job = job(pit_lane_overlaps, "pit_stops", "results")
common_stop_patterns_job = job(common_stop_patterns, "pit_stops", "lap_times", "races")
