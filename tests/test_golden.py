"""A hand-built championship with known standings: ties, a team change, NULL names
and points, and orphan keys. All names and values are made up for the test."""

import pytest
from pyspark.sql import functions as F
from paddock.plans.ingest import SPECS, to_silver
from paddock.sources import schemas


@pytest.fixture(scope="module")
def silver(spark):
    circuits = spark.createDataFrame([
        (1, "alpha", "Alpha Ring", "Alphaville", "Aland", 1.0, 2.0, 10, "u1"),
        (2, "beta", "Beta Park", "Betatown, North", "Bland", 3.0, 4.0, None, "u2"),
    ], schemas.CIRCUITS)
    constructors = spark.createDataFrame([
        (1, "red", "Red", "Team-N1", "u"), (2, "blue", "Blue", "Team-N2", "u"),
        (3, "green", "Green", "Team-N3", "u"),
    ], schemas.CONSTRUCTORS_DDL)
    drivers = spark.createDataFrame([
        (1, "aho", 11, "AHO", ("Ana", "Aho"), None, "Nat-A", "u"),
        (2, "berg", 12, "BER", ("Bo", "Berg"), None, "Nat-B", "u"),
        (3, "cole", 13, "COL", ("Cy", "Cole"), None, "Nat-C", "u"),
        (4, "dumas", 14, "DUM", ("Dé", "Dumas"), None, "Nat-D", "u"),
        (5, "eli", 15, "ELI", ("Eli", None), None, "Nat-E", "u"),
    ], schemas.DRIVERS)
    races = spark.createDataFrame([
        (1, 2020, 1, 1, "Alpha Grand Prix", None, "13:10:00", "u"),
        (2, 2020, 2, 2, "Beta Grand Prix", None, "TBC", "u"),
        (3, 2021, 1, 1, "Alpha Grand Prix", None, None, "u"),
        (4, 2020, 3, 99, "Lost Grand Prix", None, "14:00:00", "u"),
    ], schemas.RACES).withColumn("date", F.to_date(F.lit("2020-07-05")))
    rows = [
        (1, 1, 1, 1, 1, 25.0), (2, 1, 2, 2, 2, 18.0), (3, 1, 3, 3, 3, 12.5), (4, 1, 4, 2, 4, 12.5),
        (5, 2, 2, 2, 2, 7.0), (6, 2, 1, 1, None, 0.0), (7, 2, 3, 1, 5, 10.0), (8, 2, 5, 3, None, None),
        (9, 3, 1, 1, 1, 25.0), (10, 4, 1, 1, 1, 25.0), (11, 1, 99, 1, 6, 8.0), (12, 1, 1, None, 7, 6.0),
    ]
    results = spark.createDataFrame(
        [(rid, race, drv, con, 50 + rid, 1, pos, str(pos), rid, pts, 50, "t", None, None, None,
          "1:10.000", "200.0", 1) for rid, race, drv, con, pos, pts in rows], schemas.RESULTS)
    return {
        "results": to_silver(SPECS["results"], results),
        "races": to_silver(SPECS["races"], races),
        "circuits": to_silver(SPECS["circuits"], circuits, file_date="2024-07-09"),
        "drivers": to_silver(SPECS["drivers"], drivers),
        "constructors": to_silver(SPECS["constructors"], constructors),
    }


def test_race_timestamp(silver):
    got = {r.race_id: r.race_timestamp for r in silver["races"].collect()}
    assert str(got[1]) == "2020-07-05 13:10:00" and got[2] is None and got[3] is None
