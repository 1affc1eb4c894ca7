"""What was known about every race entry before the start, as input for learned models.

A driver's history is summed up per calendar year first. Windows over a whole career see
one row a year, and windows over single races stay inside a year, so the driver who entered
nearly every race is never one task's work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.latest import current_qualifying, current_results, with_race
from paddock.session import new_run_dir
from paddock.sinks.writers import ensure_database, save_table
from paddock.sources.tables import load

#: Races that make up a driver's form.
FORM_RACES = 5
#: Stands for the year of races without a date, which come last.
UNDATED = 9999


def _calendar() -> list[Column]:
    return [F.col("date").asc_nulls_last(), F.col("raceId").asc()]


def _driver_history(entries: DataFrame) -> DataFrame:
    """Per driver and race: starts, wins and the points of the last races before it."""
    races = entries.groupBy("driverId", "raceId", "date", "chapter").agg(
        F.sum("points").alias("points"), F.max((F.col("position") == 1).cast("long")).alias("won"))
    won = F.coalesce("won", F.lit(0))
    chapters = races.groupBy("driverId", "chapter").agg(
        F.count("*").alias("starts"), F.sum(won).alias("wins"),
        F.slice(F.sort_array(F.collect_list(F.struct("date", "raceId", "points")), asc=False), 1, FORM_RACES).alias("last"))
    career = Window.partitionBy("driverId").orderBy("chapter")
    earlier = career.rowsBetween(Window.unboundedPreceding, -1)
    # Each earlier year has at least one race, so as many years as races are enough.
    recent = F.flatten(F.collect_list("last").over(career.rowsBetween(-FORM_RACES, -1)))
    carried = chapters.select(
        "driverId", "chapter", F.coalesce(F.sum("starts").over(earlier), F.lit(0)).alias("starts"),
        F.coalesce(F.sum("wins").over(earlier), F.lit(0)).alias("wins"),
        F.sort_array(F.transform(recent, lambda r: F.struct(r["date"].isNull().alias("undated"), r["date"].alias("date"),
                                                            r["raceId"].alias("raceId"), r["points"].alias("points"))),
                     asc=False).alias("recent"))
    year = Window.partitionBy("driverId", "chapter").orderBy(*_calendar())
    before = year.rowsBetween(Window.unboundedPreceding, -1)
    own = races.select(
        "driverId", "raceId", "chapter", F.count("*").over(before).alias("own_starts"),
        F.coalesce(F.sum(won).over(before), F.lit(0)).alias("own_wins"),
        F.coalesce(F.sum("points").over(year.rowsBetween(-FORM_RACES, -1)), F.lit(0.0)).alias("own_points"))
    missing = F.greatest(F.lit(FORM_RACES) - F.col("own_starts"), F.lit(0)).cast("int")
    from_before = F.aggregate(F.slice("recent", F.lit(1), missing), F.lit(0.0).cast("double"), lambda total, r: total + r["points"])
    return own.join(carried, ["driverId", "chapter"]).select(
        "driverId", "raceId", (F.col("starts") + F.col("own_starts")).alias("starts_before"),
        (F.col("wins") + F.col("own_wins")).alias("wins_before"), (F.col("own_points") + from_before).alias("form_points"))


def _best_here(entries: DataFrame) -> DataFrame:
    """Per driver and race: the best position at the race's circuit before it."""
    races = entries.where("circuitId IS NOT NULL").groupBy("driverId", "circuitId", "raceId", "date", "chapter") \
        .agg(F.min("position").alias("best"))
    place = Window.partitionBy("driverId", "circuitId").orderBy("chapter").rowsBetween(Window.unboundedPreceding, -1)
    carried = races.groupBy("driverId", "circuitId", "chapter").agg(F.min("best").alias("best")) \
        .select("driverId", "circuitId", "chapter", F.min("best").over(place).alias("carried"))
    year = Window.partitionBy("driverId", "circuitId", "chapter").orderBy(*_calendar()).rowsBetween(Window.unboundedPreceding, -1)
    return (races.withColumn("own", F.min("best").over(year)).join(carried, ["driverId", "circuitId", "chapter"])
            .select("driverId", "raceId", F.least("own", "carried").alias("best_here_before")))


def _team_points(entries: DataFrame) -> DataFrame:
    """Per team and race: the team's points in earlier races of the season."""
    season = Window.partitionBy("constructorId", "year").orderBy(*_calendar()).rowsBetween(Window.unboundedPreceding, -1)
    return (entries.groupBy("constructorId", "year", "raceId", "date").agg(F.sum("points").alias("points"))
            .select("constructorId", "raceId", F.coalesce(F.sum("points").over(season), F.lit(0.0)).alias("team_points_before")))


def race_entry_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per current result of a known race, with the driver's and the team's past.

    Only earlier races count, in order of date and race id, undated ones last; the finishing
    position, the label, is the only outcome of the race itself. Without a past, counts and sums are 0
    and ``best_here_before`` is NULL. What depends on a missing driver, team or circuit is NULL.
    """
    known = with_race(current_results(results), races, "year", "date", "circuitId").select(
        "resultId", "raceId", "year", "date", "circuitId", "driverId", "constructorId", "grid", "position",
        F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points"),
        F.coalesce(F.year("date"), F.lit(UNDATED)).alias("chapter"))
    driven, built = known.where("driverId IS NOT NULL"), known.where("constructorId IS NOT NULL")
    grid = current_qualifying(qualifying).groupBy("raceId", "driverId").agg(F.min("position").alias("qualifying_position"))
    return (known.join(_driver_history(driven), ["driverId", "raceId"], "left")
            .join(_best_here(driven), ["driverId", "raceId"], "left")
            .join(_team_points(built), ["constructorId", "raceId"], "left")
            .join(grid, ["driverId", "raceId"], "left")
            .select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"), F.col("year").alias("race_year"),
                    F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
                    F.col("circuitId").alias("circuit_id"), "grid", F.col("position").alias("finish_position"),
                    "qualifying_position", "starts_before", "wins_before", "form_points", "team_points_before",
                    "best_here_before"))


def race_entry_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the feature table and replaces the stored one."""
    root = new_run_dir(spark, "features")
    database = f"features_{root.rsplit('-', 1)[-1]}"
    ensure_database(spark, database, root)
    save_table(race_entry_features(*load(spark, tables_dir, "results", "races", "qualifying")),
               f"`{database}`.race_entry_features", path=f"{root}/race_entry_features")
    return spark.table(f"`{database}`.race_entry_features")
