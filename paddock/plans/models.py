"""Learned models over the championship tables, trained and scored with Spark ML.

Feature tables are built with DataFrame aggregations; training and scoring run
as distributed Spark ML jobs. Identifier features with a bounded number of
values (circuits and teams are fixed sets) are one-hot encoded; per-driver
form is summarised into numeric features from earlier races, so the feature
width does not grow with the number of drivers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.operators.latest import (current_laps, current_qualifying, current_results,
                                      current_stops, with_race)
from paddock.session import new_run_dir
from paddock.sources.tables import job


def _computed_once(features: DataFrame, label: str) -> DataFrame:
    """Stores a feature table in the shared folder, as every pass of a training would compute it again."""
    path = new_run_dir(features.sparkSession, label)
    features.write.parquet(path)
    return features.sparkSession.read.schema(features.schema).parquet(path)


# -- lap time regression ----------------------------------------------------------


def lap_time_features(lap_times: DataFrame, races: DataFrame, results: DataFrame) -> DataFrame:
    """Clean laps (at most 1.5x their entry's median) with circuit, season, lap,
    driver and team (least team id of the driver's current results in the race)."""
    laps = with_race(current_laps(lap_times).where(F.col("milliseconds").isNotNull()), races,
                     "circuitId", "year")
    med = F.median("milliseconds").over(Window.partitionBy("raceId", "driverId"))
    laps = laps.withColumn("_med", med).where(F.col("milliseconds") <= 1.5 * F.col("_med"))
    team = (current_results(results).where(F.col("constructorId").isNotNull())
            .groupBy("raceId", "driverId").agg(F.min("constructorId").alias("team")))
    return laps.join(team, ["raceId", "driverId"], "left").select(
        "raceId", "driverId", "lap", "circuitId", "year", "team", "milliseconds")


def lap_time_regression(lap_times: DataFrame, races: DataFrame, results: DataFrame,
                        train_until: int = 2019) -> DataFrame:
    """Predict lap times of seasons after ``train_until`` from a model trained on
    the seasons up to it.

    Log lap time is modelled as circuit + team effects (one-hot), a season trend,
    lap number, and the driver's mean residual pace on training laps. Never uses
    a test lap's own time.
    """
    data = _computed_once(lap_time_features(lap_times, races, results).where(F.col("year").isNotNull()), "lap-features")
    # Season trend as a piecewise-linear (hinge) curve: extrapolation past the
    # training seasons follows the slope of the most recent segment.
    knots = (1980, 2000, 2010)
    data = (data.withColumn("log_ms", F.log("milliseconds"))
            .withColumn("circuit_key", F.coalesce(F.col("circuitId").cast("string"), F.lit("none")))
            .withColumn("team_key", F.coalesce(F.col("team").cast("string"), F.lit("none")))
            .withColumn("season", F.col("year").cast("double"))
            .withColumn("first_lap", (F.col("lap") == 1).cast("double")))
    for knot in knots:
        data = data.withColumn(f"after_{knot}", F.greatest(F.col("season") - knot, F.lit(0.0)))
    train = data.where(F.col("year") <= train_until)
    test = data.where(F.col("year") > train_until)
    stages = [
        StringIndexer(inputCols=["circuit_key", "team_key"], outputCols=["circuit_ix", "team_ix"],
                      handleInvalid="keep"),
        OneHotEncoder(inputCols=["circuit_ix", "team_ix"], outputCols=["circuit_vec", "team_vec"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["circuit_vec", "team_vec", "season", *[f"after_{k}" for k in knots],
                                   "lap", "first_lap"], outputCol="features"),
        LinearRegression(featuresCol="features", labelCol="log_ms", regParam=1e-6,
                         elasticNetParam=0.0),
    ]
    model = Pipeline(stages=stages).fit(train)
    # Driver pace: mean residual of the driver's training laps (0 for new drivers).
    residual = model.transform(train).groupBy("driverId").agg(
        F.avg(F.col("log_ms") - F.col("prediction")).alias("pace"))
    scored = model.transform(test).join(residual, "driverId", "left")
    predicted = F.exp(F.col("prediction") + F.coalesce("pace", F.lit(0.0)))
    return scored.select(F.col("raceId").alias("race_id"), F.col("driverId").alias("driver_id"), "lap",
                         predicted.alias("predicted_ms"))


# -- podium classifier -------------------------------------------------------------


def podium_features(results: DataFrame, races: DataFrame, qualifying: DataFrame) -> DataFrame:
    """One row per current result with what is known before the start: grid (0 as
    last), qualifying position, season, and the driver's and team's earlier form.

    Earlier form comes from seasons before this one (per driver or team and
    season, then a running sum over seasons) and from earlier races of the same
    season: windows over one driver's season or one team's seasons, never over a
    whole career's rows.
    """
    cur = with_race(current_results(results), races, "year", "date")
    cur = cur.withColumn("podium", F.coalesce(F.col("position").between(1, 3), F.lit(False)).cast("int"))
    quali = (current_qualifying(qualifying).groupBy("raceId", "driverId")
             .agg(F.min("position").alias("quali_pos")))
    data = cur.join(quali, ["raceId", "driverId"], "left")

    def past_seasons(key: str, prefix: str) -> DataFrame:
        per = data.where(F.col(key).isNotNull()).groupBy(key, "year").agg(
            F.count(F.lit(1)).alias("n"), F.sum("podium").alias("p"))
        w = Window.partitionBy(key).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
        return per.select(key, "year",
                          F.sum("n").over(w).alias(f"{prefix}_starts"),
                          F.sum("p").over(w).alias(f"{prefix}_podiums"))

    data = data.join(past_seasons("driverId", "drv"), ["driverId", "year"], "left") \
        .join(past_seasons("constructorId", "team"), ["constructorId", "year"], "left")
    # Summed per race first: a driver's other entry in the same race isn't known before the start.
    season_w = (Window.partitionBy("driverId", "year").orderBy(F.col("date").asc_nulls_last(), "raceId")
                .rowsBetween(Window.unboundedPreceding, -1))
    season = (data.where(F.col("driverId").isNotNull()).groupBy("driverId", "year", "date", "raceId")
              .agg(F.sum("podium").alias("p"), F.count(F.lit(1)).alias("n"))
              .select("driverId", "raceId", F.sum("p").over(season_w).alias("season_podiums"),
                      F.sum("n").over(season_w).alias("season_starts")))
    data = data.join(season, ["driverId", "raceId"], "left")

    def rate(podiums: str, starts: str):
        """A podium rate shrunk toward 10% for drivers or teams with few starts."""
        return (F.coalesce(F.col(podiums), F.lit(0)) + 0.1) / (F.coalesce(F.col(starts), F.lit(0)) + 1.0)

    return data.select(
        "resultId", "year", "podium",
        F.when(F.col("grid").isNull() | (F.col("grid") <= 0), 40).otherwise(F.col("grid")).cast("double")
        .alias("grid_pos"),
        F.when(F.col("quali_pos").isNull() | (F.col("quali_pos") <= 0), 40).otherwise(F.col("quali_pos"))
        .cast("double").alias("quali_pos"),
        rate("drv_podiums", "drv_starts").alias("driver_rate"),
        rate("team_podiums", "team_starts").alias("team_rate"),
        rate("season_podiums", "season_starts").alias("season_rate"),
        F.col("year").cast("double").alias("season"))


def podium_finish_classifier(results: DataFrame, races: DataFrame, qualifying: DataFrame,
                             train_until: int = 2015) -> DataFrame:
    """Probability of a podium finish for every result of the seasons after
    ``train_until``, from a regularised logistic regression trained on the seasons
    up to it (grid and qualifying enter as reciprocal and log positions, since
    podium chances fall off steeply from the front)."""
    data = podium_features(results, races, qualifying).where(F.col("year").isNotNull())
    data = (data.withColumn("grid_inv", 1.0 / F.col("grid_pos"))
            .withColumn("quali_inv", 1.0 / F.col("quali_pos"))
            .withColumn("grid_log", F.log("grid_pos")))
    features = ["grid_inv", "grid_log", "quali_inv", "driver_rate", "team_rate", "season_rate"]
    stages = [VectorAssembler(inputCols=features, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              LogisticRegression(featuresCol="features", labelCol="podium", regParam=0.01,
                                 elasticNetParam=0.0, maxIter=100)]
    model = Pipeline(stages=stages).fit(data.where(F.col("year") <= train_until))
    scored = model.transform(data.where(F.col("year") > train_until))
    return scored.select(F.col("resultId").alias("result_id"),
                         vector_to_array("probability")[1].alias("probability"))


# -- driver style clusters ---------------------------------------------------------


def driver_profiles(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame,
                    qualifying: DataFrame) -> DataFrame:
    """Per driver: pace (mean lap time relative to the race median), consistency
    (spread of that ratio), overtaking (mean places gained from grid), reliability
    (share of entries classified), qualifying (mean position) and pit-stop speed
    relative to the race median. Drivers with at least one result."""
    laps = current_laps(lap_times).where(F.col("milliseconds").isNotNull())
    laps = laps.withColumn("ratio", F.try_divide(F.col("milliseconds"), F.median("milliseconds").over(
        Window.partitionBy("raceId"))))
    pace = laps.groupBy("driverId").agg(F.avg("ratio").alias("pace"),
                                        F.stddev_samp("ratio").alias("consistency"))
    res = current_results(results).where(F.col("driverId").isNotNull())
    race = res.groupBy("driverId").agg(
        F.avg(F.when((F.col("grid") > 0) & F.col("position").isNotNull(),
                     F.col("grid") - F.col("position"))).alias("overtaking"),
        F.avg(F.col("position").isNotNull().cast("double")).alias("reliability"))
    quali = current_qualifying(qualifying).groupBy("driverId").agg(
        F.avg("position").alias("qualifying"))
    stops = current_stops(pit_stops).where(F.col("milliseconds").isNotNull())
    stops = stops.withColumn("ratio", F.try_divide(F.col("milliseconds"), F.median("milliseconds").over(
        Window.partitionBy("raceId"))))
    pits = stops.groupBy("driverId").agg(F.avg("ratio").alias("pit_speed"))
    out = race.join(pace, "driverId", "left").join(quali, "driverId", "left").join(pits, "driverId", "left")
    return out


STYLE_FEATURES = ["pace", "consistency", "overtaking", "reliability", "qualifying", "pit_speed"]


def driver_style_clusters(results: DataFrame, lap_times: DataFrame, pit_stops: DataFrame,
                          qualifying: DataFrame, k: int = 6) -> DataFrame:
    """K-means clusters of standardised driver profiles; missing measures take the
    field's mean. Returns each driver's profile, cluster and distance to its centre."""
    profiles = _computed_once(driver_profiles(results, lap_times, pit_stops, qualifying), "driver-profiles")
    means = profiles.agg(*[F.avg(c).alias(c) for c in STYLE_FEATURES]).first().asDict()
    filled = profiles.fillna({c: float(means[c] or 0.0) for c in STYLE_FEATURES})
    stages = [VectorAssembler(inputCols=STYLE_FEATURES, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
              KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=11)]
    model = Pipeline(stages=stages).fit(filled)
    centers = model.stages[-1].clusterCenters()
    scored = model.transform(filled)
    center_of = F.array(*[F.array(*[F.lit(float(x)) for x in c]) for c in centers])
    feats = vector_to_array("features")
    dist = F.sqrt(F.aggregate(
        F.zip_with(feats, F.element_at(center_of, F.col("cluster") + 1), lambda a, b: (a - b) * (a - b)),
        F.lit(0.0), lambda acc, x: acc + x))
    return scored.select(F.col("driverId").alias("driver_id"), *STYLE_FEATURES,
                         F.col("cluster").cast("int").alias("cluster"), dist.alias("distance"))


lap_time_regression_job = job(lap_time_regression, "lap_times", "races", "results")
podium_finish_classifier_job = job(podium_finish_classifier, "results", "races", "qualifying")
driver_style_clusters_job = job(driver_style_clusters, "results", "lap_times", "pit_stops", "qualifying")
