"""Streaming jobs: lap-time dedup, live race positions, pit-stop windows, out-laps
after pit stops and season standings from results deliveries.

Every job takes the delivery folder of its source and a working folder, runs
its stream until the available input is processed (or keeps running), and
reads back the maintained table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans.ingest import SPECS
from paddock.streaming.keyed import delivery_stream, keyed_state, run_first_arrivals, run_keyed_rows
from paddock.streaming.out_laps import run_out_laps

LAP_KEY = ["raceId", "driverId", "lap"]


def lap_times_first_arrival(spark: SparkSession, lap_root: str, work: str) -> DataFrame:
    """Each lap once, as it first arrived, with the date of that delivery; later
    copies, including re-deliveries weeks later, are dropped.

    All deliveries present are one batch, in which the earliest date wins, whatever the order of their files.
    """
    stream = delivery_stream(spark, SPECS["lap_times"], lap_root)
    run_first_arrivals(stream, LAP_KEY, ["position", "time", "milliseconds"], f"{work}/sink", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink").select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "position", "time",
        "milliseconds", F.col("file_date").alias("first_file_date"))


def live_race_positions(spark: SparkSession, lap_root: str, work: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Per race and driver: latest completed lap, position there, laps seen and
    elapsed time over distinct laps.

    The stream keeps each lap's row from its latest delivery, so a repeated lap counts
    once and a corrected one replaces the earlier row; positions roll up that table,
    and the latest lap is a maximum, so a late lap never moves a driver backwards.
    """
    stream = delivery_stream(spark, SPECS["lap_times"], lap_root, files_per_batch)
    run_keyed_rows(stream, LAP_KEY, ["position", "milliseconds"], f"{work}/sink", f"{work}/checkpoint")
    laps = keyed_state(spark, f"{work}/sink", LAP_KEY)
    return laps.groupBy(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id")).agg(
        F.max("lap").alias("last_lap"),
        F.max_by("position", "lap").alias("position"),
        F.count(F.lit(1)).alias("laps_seen"),
        F.sum(F.col("milliseconds").cast("long")).alias("elapsed_ms"))


def pit_stop_lap_windows(spark: SparkSession, pit_root: str, work: str, width: int = 10,
                         files_per_batch: int | None = None) -> DataFrame:
    """Distinct stops per race in ``width``-lap windows, with distinct drivers.

    The stream keeps, per stop, the lap of its earliest delivery; the windows
    are a roll-up of that maintained stop table.
    """
    stream = delivery_stream(spark, SPECS["pit_stops"], pit_root, files_per_batch)
    key = ["raceId", "driverId", "stop"]
    run_keyed_rows(stream, key, ["lap"], f"{work}/sink", f"{work}/checkpoint", earliest=True)
    stops = keyed_state(spark, f"{work}/sink", key, earliest=True).where(F.col("lap").isNotNull())
    windowed = stops.withColumn("window_start", (F.floor(F.col("lap") / width) * width).cast("int"))
    return windowed.groupBy(F.col("raceId").alias("race_id"), "window_start").agg(
        F.count(F.lit(1)).alias("stops"), F.countDistinct("driverId").alias("drivers"))


def pit_stop_out_laps(spark: SparkSession, pit_root: str, lap_root: str, work: str,
                      files_per_batch: int | None = None) -> DataFrame:
    """Each pit stop with the lap that followed it, reported by the batch in which the
    second of the two arrives; ``complete_date`` is the later of their delivery dates.

    A stop or lap counts as it first arrived (within a batch: with its earliest date).
    Stops without a lap number, or whose next lap never comes, are not reported.
    """
    stops = delivery_stream(spark, SPECS["pit_stops"], pit_root, files_per_batch)
    laps = delivery_stream(spark, SPECS["lap_times"], lap_root, files_per_batch)
    run_out_laps(stops, laps, f"{work}/sink", f"{work}/arrivals", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/sink").drop("batch_id")


def season_points_from_stream(spark: SparkSession, results_root: str, races: DataFrame,
                              work: str, files_per_batch: int | None = None) -> DataFrame:
    """Season points, wins and entries per driver id from the results stream.

    The stream keeps each result's row from its latest delivery, so corrections
    replace earlier rows as they arrive; the season totals roll up that table
    joined to the (static) races.
    """
    stream = delivery_stream(spark, SPECS["results"], results_root, files_per_batch)
    run_keyed_rows(stream, ["resultId"], ["raceId", "driverId", "points", "position"], f"{work}/sink",
                   f"{work}/checkpoint")
    current = keyed_state(spark, f"{work}/sink", ["resultId"])
    kept = current.where(F.col("driverId").isNotNull()).join(races.select("raceId", "year"), "raceId")
    return kept.groupBy(F.col("year").alias("race_year"), F.col("driverId").alias("driver_id")).agg(
        F.sum(F.coalesce(F.col("points"), F.lit(0.0)).cast("double")).alias("points"),
        F.count_if(F.col("position") == 1).alias("wins"), F.count(F.lit(1)).alias("entries"))
