"""Races without a season or circuit stay in every result. All rows are made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

import compare
from paddock.plans import models
from paddock.plans import results_analytics as results
from paddock.sources.readers import read_table


def entries(spark, *rows):
    """(result, race, driver, team, position, points)"""
    return spark.createDataFrame(
        [(*r, 1, "2024-01-07") for r in rows],
        "resultId long, raceId long, driverId long, constructorId long, position int, points float, grid int, file_date string")


def calendar(spark, *rows):
    return spark.createDataFrame([(i, year, 1, dt.date(2001, 1, i)) for i, year in rows],
                                 "raceId long, year int, circuitId long, date date")


def test_team_points_of_an_unknown_season(spark):
    res = entries(spark, (1, 1, 1, 1, 1, 30.0), (2, 1, 2, 2, 2, 10.0), (3, 2, 1, 1, 1, 5.0))
    races = calendar(spark, (1, None), (2, 2001))
    share = {(r.race_year, r.constructor_id): r.share for r in results.constructor_points_share(res, races).collect()}
    assert share == {(None, 1): 0.75, (None, 2): 0.25, (2001, 1): 1.0}
    progress = results.constructor_points_progression(res, races).collect()
    assert {(r.race_year, r.race_id, r.constructor_id, r.standing) for r in progress} == \
        {(None, 1, 1, 1), (None, 1, 2, 2), (2001, 2, 1, 1)}


def test_podium_features_ignore_the_same_race(spark):
    res = entries(spark, (1, 1, 1, 1, 1, 25.0), (2, 1, 1, 1, 9, 0.0), (3, 2, 1, 1, 9, 0.0))
    qualifying = spark.createDataFrame([], "qualifyId long, raceId long, driverId long, position int, file_date string")
    rows = models.podium_features(res, calendar(spark, (1, 2001), (2, 2001)), qualifying).collect()
    rates = {r.resultId: round(r.season_rate, 6) for r in rows}
    assert rates == {1: 0.1, 2: 0.1, 3: round(1.1 / 3, 6)}


def test_every_test_lap_gets_a_prediction(spark):
    tables = compare.data_dir("sf0.001")
    laps, races, res = (read_table(spark, tables, n) for n in ("lap_times", "races", "results"))
    circuit = races.where("year > 2019 and circuitId is not null").agg(F.min("circuitId")).first()[0]
    races = races.withColumn("circuitId", F.when(F.col("circuitId") != circuit, F.col("circuitId")))
    expected = models.lap_time_features(laps, races, res).where("year > 2019").count()
    assert models.lap_time_regression(laps, races, res).count() == expected
