"""Held-out quality of the learned models on the sf0.01 tables."""

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

import compare
from paddock.operators.latest import current_laps, current_results, with_race
from paddock.plans import models


@pytest.fixture(scope="module")
def tables():
    return compare.data_dir("sf0.01")


def test_lap_time_regression_error(spark, tables):
    pred = models.lap_time_regression_job(spark, tables)
    laps = current_laps(spark.read.parquet(f"{tables}/lap_times.parquet")).select(
        F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap", "milliseconds")
    err = pred.join(laps, ["race_id", "driver_id", "lap"]).select(
        F.median(F.abs(F.col("predicted_ms") - F.col("milliseconds")) / F.col("milliseconds"))).first()[0]
    assert err <= 0.02


def test_podium_classifier_auc(spark, tables):
    pred = models.podium_finish_classifier_job(spark, tables)
    results = spark.read.parquet(f"{tables}/results.parquet")
    races = spark.read.parquet(f"{tables}/races.parquet")
    truth = with_race(current_results(results), races).select(
        F.col("resultId").alias("result_id"),
        F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("double").alias("label"),
        (-F.when(F.col("grid") <= 0, 1000).otherwise(F.col("grid"))).cast("double").alias("neg_grid"))
    joined = pred.join(truth, "result_id")
    assert joined.count() == pred.count() and pred.where("probability < 0 or probability > 1").count() == 0
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability").evaluate(joined)
    grid_auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="neg_grid").evaluate(joined)
    assert auc >= 0.78 and auc >= grid_auc - 0.01


def test_style_clusters_cover_every_driver_with_results(spark, tables):
    clusters = models.driver_style_clusters_job(spark, tables)
    results = spark.read.parquet(f"{tables}/results.parquet").where("driverId is not null")
    assert clusters.count() == results.select("driverId").distinct().count()
    assert clusters.where("cluster is null or distance is null").count() == 0


def test_clustering_computes_its_features_once(spark, tables):
    plan = models.driver_style_clusters_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "driver-profiles" in plan


def test_regression_computes_its_features_once(spark, tables):
    plan = models.lap_time_regression_job(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "lap-features" in plan
