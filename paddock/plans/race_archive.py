"""Each race's complete record as one nested document, for websites and other programs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.latest import current_laps, current_qualifying, current_results, current_stops, latest_rows
from paddock.session import new_run_dir
from paddock.sources.tables import load


def _per_race(rows: DataFrame, name: str, *fields: Column | str) -> DataFrame:
    """A list of each race's rows, ordered by their fields from the first on."""
    return rows.groupBy("raceId").agg(F.sort_array(F.collect_list(F.struct(*fields))).alias(name))


def race_documents(races: DataFrame, circuits: DataFrame, results: DataFrame, drivers: DataFrame, constructors: DataFrame,
                   qualifying: DataFrame, pit_stops: DataFrame, lap_times: DataFrame) -> DataFrame:
    """One row per race with its entries, qualifying, pit stops and laps as lists, empty where it has none.

    Only each row's latest delivery counts. Unknown drivers, teams and circuits leave their names NULL and
    remove nothing. A race is a bounded group: its drivers times its laps.
    """
    driver = F.col("driverId").alias("driver_id")
    names = drivers.groupBy("driverId").agg(F.min(F.concat("name.forename", F.lit(" "), "name.surname")).alias("driver_name"))
    teams = constructors.groupBy("constructorId").agg(F.min("name").alias("team"))
    entries = current_results(results).join(names, "driverId", "left").join(teams, "constructorId", "left")
    lists = {
        "entries": _per_race(entries, "entries", F.col("resultId").alias("result_id"), driver, "driver_name", "team",
                             "grid", "position", "points", "time"),
        "qualifying": _per_race(current_qualifying(qualifying), "qualifying", F.col("qualifyId").alias("qualify_id"),
                                driver, "position", "q1", "q2", "q3"),
        "stops": _per_race(current_stops(pit_stops), "stops", driver, "stop", "lap", "milliseconds"),
        "laps": _per_race(current_laps(lap_times), "laps", driver, "lap", "position", "milliseconds"),
    }
    places = latest_rows(circuits, ["circuitId"]).select("circuitId", F.col("name").alias("circuit_name"))
    documents = races.join(places, "circuitId", "left")
    for rows in lists.values():
        documents = documents.join(rows, "raceId", "left")
    return documents.select(
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("name").alias("race_name"),
        F.col("date").alias("race_date"), "circuit_name", *(F.coalesce(name, F.array()).alias(name) for name in lists))


def publish_documents(documents: DataFrame, path: str) -> DataFrame:
    """Replace the published documents: gzipped JSON, one race a line, in one folder per season. Returns them read back."""
    (documents.withColumn("season", F.col("race_year")).hint("rebalance", "season").write.mode("overwrite")
     .options(partitionOverwriteMode="static", ignoreNullFields="false", compression="gzip").partitionBy("season").json(path))
    return documents.sparkSession.read.schema(documents.schema).json(path).select(*documents.columns)


def race_archive_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published documents of all races."""
    tables = load(spark, tables_dir, "races", "circuits", "results", "drivers", "constructors", "qualifying", "pit_stops", "lap_times")
    return publish_documents(race_documents(*tables), f"{new_run_dir(spark, 'race-archive')}/documents")
