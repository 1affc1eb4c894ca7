"""The standings' history extended delivery by delivery, and features before and after later races."""

import compare
from pyspark.sql import functions as F

from paddock.plans.features import race_entry_features
from paddock.plans.reference_sql import reference_sql
from paddock.plans.standings_history import extend_history
from paddock.sources.tables import load


def test_history_grows_with_deliveries(spark, scratch):
    tables = compare.data_dir("odd")
    results, races = load(spark, tables, "results", "races")
    for until in ("2022", "2025", "9999"):
        history = extend_history(spark, scratch, results.where(F.col("file_date") < until), races)
    assert compare.diff(history, compare.duck(tables), reference_sql("standings_version_history")) is None
    assert history.where("valid_to IS NULL").count() > 0


def test_later_races_change_no_earlier_features(spark):
    results, races, qualifying = load(spark, compare.data_dir("sf0.001"), "results", "races", "qualifying")
    later = races.where("date >= '2000-01-01'").select("raceId", F.lit(True).alias("later"))
    changed = results.join(later, "raceId", "left").withColumn(
        "points", F.when(F.col("later"), F.lit(99.0)).otherwise(F.col("points")).cast("float")).withColumn(
        "position", F.when(F.col("later"), F.lit(1)).otherwise(F.col("position"))).select(*results.columns)
    before, after = (race_entry_features(r, races, qualifying).where("race_year < 2000") for r in (results, changed))
    assert before.count() > 0 and before.exceptAll(after).isEmpty()
