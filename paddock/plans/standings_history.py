"""Every version of the season standings, so that they can be shown as after any delivery.

A result's contribution starts with the delivery that brings it and ends with the one that
corrects it. Added up over deliveries, contributions give each driver's points and wins
after every delivery that changed the season, without replaying the deliveries one by one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.ranking import rank_by_scores
from paddock.session import new_run_dir
from paddock.sources.tables import load

HISTORY = "race_year int, driver_id long, points double, wins long, standing int, valid_from string, valid_to string"
#: Season of the races without a year.
NO_YEAR = -1


def _delivered(results: DataFrame, races: DataFrame) -> DataFrame:
    """Each delivered version of a result once, with its season; NULL where it counts for none."""
    seasons = races.select("raceId", F.coalesce("year", F.lit(NO_YEAR)).alias("season"))
    return results.dropDuplicates(["resultId", "file_date"]).join(seasons, "raceId", "left").select(
        "resultId", "file_date", "driverId", F.when(F.col("driverId").isNotNull(), F.col("season")).alias("season"),
        F.coalesce(F.col("points").cast("double"), F.lit(0.0)).alias("points"),
        F.coalesce((F.col("position") == 1).cast("long"), F.lit(0)).alias("wins"))


def standings_versions(delivered: DataFrame) -> DataFrame:
    """The versions of all drivers' standings, from delivered result versions."""
    own = Window.partitionBy("resultId").orderBy("file_date")
    spans = delivered.withColumn("until", F.lead("file_date").over(own)).where("season IS NOT NULL")
    turns = F.array(F.struct(F.col("file_date").alias("date"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("date"), F.lit(-1).alias("sign")))
    changes = (spans.select("season", "driverId", "points", "wins", F.explode(turns).alias("turn")).where("turn.date IS NOT NULL")
               .groupBy("season", "driverId", F.col("turn.date").alias("date"))
               .agg(*(F.sum(F.col("turn.sign") * F.col(c)).alias(c) for c in ("points", "wins")), F.sum("turn.sign").alias("entries"))
               .where("points != 0 OR wins != 0 OR entries != 0"))
    season = Window.partitionBy("season")
    steps = changes.select("season", "date").distinct().select(
        "season", "date", F.row_number().over(season.orderBy("date")).alias("step"), F.count("*").over(season).alias("steps"))
    driver = Window.partitionBy("season", "driverId").orderBy("step")
    so_far = driver.rowsBetween(Window.unboundedPreceding, 0)
    after = changes.join(steps, ["season", "date"]).select(
        "season", "driverId", *(F.sum(c).over(so_far).alias(c) for c in ("points", "wins", "entries")), "step",
        F.coalesce(F.lead("step").over(driver) - 1, F.col("steps")).alias("last"))
    # Others move a driver too, so each driver present is ranked after every change in the season.
    present = after.where("entries > 0").select("season", "driverId", "points", "wins", F.explode(F.sequence("step", "last")).alias("step"))
    ranked = rank_by_scores(present, ["season", "step"], ["points", "wins"], [F.desc("points"), F.desc("wins")], "standing")
    values = F.struct("points", "wins", "standing")
    same = (F.lag("step").over(driver) == F.col("step") - 1) & (F.lag(values).over(driver) == values)
    versions = (ranked.withColumn("new", F.when(same, 0).otherwise(1)).withColumn("version", F.sum("new").over(so_far))
                .groupBy("season", "driverId", "version", "points", "wins", "standing")
                .agg(F.min("step").alias("step"), (F.max("step") + 1).alias("next")))
    ends = steps.select("season", F.col("step").alias("next"), F.col("date").alias("valid_to"))
    return versions.join(steps, ["season", "step"]).join(ends, ["season", "next"], "left").select(
        F.nullif("season", F.lit(NO_YEAR)).alias("race_year"), F.col("driverId").alias("driver_id"), "points", "wins",
        "standing", F.col("date").alias("valid_from"), "valid_to")


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A stored table, empty before its first write."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def extend_history(spark: SparkSession, root: str, results: DataFrame, races: DataFrame) -> DataFrame:
    """Take the deliveries of ``results`` that the history below ``root`` doesn't cover yet into it.

    Only seasons whose results they touch are written again, which closes changed versions and opens new ones. The
    deliveries are noted last, so a stopped run is repeated with the same outcome.
    """
    history, noted = f"{root}/versions", f"{root}/deliveries"
    covered = _stored(spark, noted, "file_date string")
    dates = [r["file_date"] for r in results.select("file_date").distinct().join(covered, "file_date", "left_anti").collect()]
    if dates:
        delivered = _delivered(results, races)
        touched = delivered.join(delivered.where(F.col("file_date").isin(dates)).select("resultId").distinct(), "resultId") \
            .where("season IS NOT NULL").select("season").distinct()
        involved = delivered.join(delivered.join(touched, "season").select("resultId").distinct(), "resultId")
        versions = standings_versions(involved).withColumn("season", F.coalesce("race_year", F.lit(NO_YEAR)))
        (versions.join(touched, "season").drop("season").hint("rebalance", "race_year").write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("race_year").parquet(history))
        spark.createDataFrame([(d,) for d in dates], "file_date string").coalesce(1).write.mode("append").parquet(noted)
    return _stored(spark, history, HISTORY).select(*(field.split()[0] for field in HISTORY.split(", ")))


def standings_version_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The history of the standings after all deliveries, stored by season."""
    return extend_history(spark, new_run_dir(spark, "standings-history"), *load(spark, tables_dir, "results", "races"))
