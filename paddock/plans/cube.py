"""Points by season, circuit, team and nationality with every subtotal, for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.latest import current_results, with_race
from paddock.session import new_run_dir
from paddock.sinks.writers import ensure_database, save_table
from paddock.sources.tables import load

DIMENSIONS = ("race_year", "circuit_id", "constructor_id", "nationality")


def points_cube(results: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Points, wins and drivers for every selection of the dimensions; ``level`` names the selected ones.

    A dimension that isn't selected is NULL, as is an unknown value: ``level`` tells them apart.
    Results are first added up per driver and set of values, so that only these rows are
    repeated for the sixteen selections.
    """
    entries = with_race(current_results(results), races, "year", "circuitId").join(drivers.select("driverId", "nationality"), "driverId", "left")
    added = entries.groupBy(F.col("year").alias("race_year"), F.col("circuitId").alias("circuit_id"),
                            F.col("constructorId").alias("constructor_id"), "nationality", "driverId").agg(
        F.sum(F.coalesce(F.col("points").cast("double"), F.lit(0.0))).alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    selected = F.concat_ws(",", *(F.when(F.grouping(d) == 0, d) for d in DIMENSIONS))
    return added.cube(*DIMENSIONS).agg(
        selected.alias("level"), F.sum("points").alias("points"), F.sum("wins").alias("wins"), F.countDistinct("driverId").alias("drivers")
    ).select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *DIMENSIONS, "points", "wins", "drivers")


def points_cube_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds the cube and replaces the stored table."""
    root = new_run_dir(spark, "cube")
    database = f"cube_{root.rsplit('-', 1)[-1]}"
    ensure_database(spark, database, root)
    save_table(points_cube(*load(spark, tables_dir, "results", "races", "drivers")), f"`{database}`.points_cube", path=f"{root}/points_cube")
    return spark.table(f"`{database}`.points_cube")
