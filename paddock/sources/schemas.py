"""Declared schemas of the eight raw source files.

Text inputs are never schema-inferred. CSV columns bind by position and JSON
fields by exact (case-sensitive) name. Identifiers are 64-bit because they
exceed 32 bits at large scale.
"""

from pyspark.sql.types import (DateType, DoubleType, FloatType, IntegerType, LongType,
                               StringType, StructField, StructType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CIRCUITS = _schema(
    ("circuitId", LongType()), ("circuitRef", StringType()), ("name", StringType()),
    ("location", StringType()), ("country", StringType()), ("lat", DoubleType()),
    ("lng", DoubleType()), ("alt", IntegerType()), ("url", StringType()),
)

# Constructors are declared with a DDL string rather than a StructType.
CONSTRUCTORS_DDL = ("constructorId BIGINT, constructorRef STRING, name STRING, "
                    "nationality STRING, url STRING")

RACES = _schema(
    ("raceId", LongType()), ("year", IntegerType()), ("round", IntegerType()),
    ("circuitId", LongType()), ("name", StringType()), ("date", DateType()),
    ("time", StringType()), ("url", StringType()),
)

DRIVER_NAME = _schema(("forename", StringType()), ("surname", StringType()))

DRIVERS = _schema(
    ("driverId", LongType()), ("driverRef", StringType()), ("number", IntegerType()),
    ("code", StringType()), ("name", DRIVER_NAME), ("dob", DateType()),
    ("nationality", StringType()), ("url", StringType()),
)

PIT_STOPS = _schema(
    ("raceId", LongType()), ("driverId", LongType()), ("stop", StringType()),
    ("lap", IntegerType()), ("time", StringType()), ("duration", StringType()),
    ("milliseconds", IntegerType()),
)

LAP_TIMES = _schema(
    ("raceId", LongType()), ("driverId", LongType()), ("lap", IntegerType()),
    ("position", IntegerType()), ("time", StringType()), ("milliseconds", IntegerType()),
)

QUALIFYING = _schema(
    ("qualifyId", LongType()), ("raceId", LongType()), ("driverId", LongType()),
    ("constructorId", LongType()), ("number", IntegerType()), ("position", IntegerType()),
    ("q1", StringType()), ("q2", StringType()), ("q3", StringType()),
)

RESULTS = _schema(
    ("resultId", LongType()), ("raceId", LongType()), ("driverId", LongType()),
    ("constructorId", LongType()), ("number", IntegerType()), ("grid", IntegerType()),
    ("position", IntegerType()), ("positionText", StringType()),
    ("positionOrder", IntegerType()), ("points", FloatType()), ("laps", IntegerType()),
    ("time", StringType()), ("milliseconds", IntegerType()), ("fastestLap", IntegerType()),
    ("rank", IntegerType()), ("fastestLapTime", StringType()),
    ("fastestLapSpeed", StringType()), ("statusId", IntegerType()),
)

RAW_SCHEMAS = {
    "circuits": CIRCUITS,
    "constructors": CONSTRUCTORS_DDL,
    "races": RACES,
    "drivers": DRIVERS,
    "pit_stops": PIT_STOPS,
    "lap_times": LAP_TIMES,
    "qualifying": QUALIFYING,
    "results": RESULTS,
}

# Natural keys of each raw table, by source column name.
NATURAL_KEYS = {
    "circuits": ("circuitId", "file_date"),
    "constructors": ("constructorId",),
    "drivers": ("driverId",),
    "races": ("raceId",),
    "results": ("resultId",),
    "qualifying": ("qualifyId",),
    "pit_stops": ("raceId", "driverId", "stop"),
    "lap_times": ("raceId", "driverId", "lap"),
}
