"""Column helpers."""

import datetime as dt

from pyspark.sql import functions as F

from paddock.functions.columns import age_in_years, clock_to_ms, ms_to_clock, race_timestamp
from paddock.functions.text import fold_text


def test_clock_to_ms(spark):
    df = spark.createDataFrame([("1:23.456",), ("12:00.001",), ("\\N",), ("",), (None,),
                                ("1:2.345",), ("83.456",), ("1:23.456\n",), ("9" * 50 + ":00.000",), ("99999:00.000",)], "t string")
    got = [r.ms for r in df.select(clock_to_ms("t").alias("ms")).collect()]
    assert got == [83456, 720001] + [None] * 8


def test_ms_to_clock(spark):
    df = spark.createDataFrame([(83456,), (60000,), (5001,), (1800000,)], "ms int")
    got = [r.t for r in df.select(ms_to_clock("ms").alias("t")).collect()]
    assert got == ["1:23.456", "1:00.000", "0:05.001", "30:00.000"]


def test_race_timestamp_is_utc_and_lenient(spark):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    df = spark.createDataFrame([("2020-07-05", "13:10:00"), ("2020-07-05", "TBC"),
                                ("2020-07-05", "\\N"), ("2020-07-05", None), ("2020-07-05", "25:00:00")],
                               "d string, t string")
    got = [r.ts for r in df.select(race_timestamp(F.to_date("d"), "t").alias("ts")).collect()]
    assert got[0] == dt.datetime(2020, 7, 5, 13, 10) and got[1:] == [None] * 4


def test_age_counts_leap_birthdays_on_first_of_march(spark):
    df = spark.createDataFrame([
        (dt.date(2000, 2, 29), dt.date(2021, 2, 28)), (dt.date(2000, 2, 29), dt.date(2021, 3, 1)),
        (dt.date(1990, 6, 15), dt.date(2020, 6, 15)), (dt.date(1990, 6, 15), dt.date(2020, 6, 14)),
        (None, dt.date(2020, 1, 1))], "b date, d date")
    got = [r.a for r in df.select(age_in_years("b", "d").alias("a")).collect()]
    assert got == [20, 21, 30, 29, None]


def test_fold_text():
    assert fold_text("  René   DUMAS ") == "rene dumas"
    assert fold_text("Hårsél") == "harsel"
    assert fold_text("Søren") == "søren"
    assert fold_text(None) is None
