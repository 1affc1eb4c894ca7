"""Bronze to silver: eight declarative dataset specs and one ingest function.

The eight source files differ only in format, schema, column mapping and sink
layout, so each is a :class:`DatasetSpec` and one function applies any of them.
Every silver table ends with the lineage columns ``source`` (a run parameter),
``file_date`` (the delivery the row came from) and ``ingestion_date`` (the load
time, one value per run). No ingest filters or deduplicates: rows out equal
rows in.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paddock.functions.columns import full_name, race_timestamp
from paddock.sinks.writers import save_table, write_parquet, write_parquet_partitioned
from paddock.sources import readers, schemas

Projection = Callable[[], list[Column]]


def _renamed(*pairs: tuple[str, str]) -> Projection:
    return lambda: [F.col(src).alias(dst) for src, dst in pairs]


@dataclass(frozen=True)
class DatasetSpec:
    """How one raw source becomes one silver table."""

    name: str
    file_format: str              # "csv" or "json"
    schema: StructType | str
    project: Projection           # source columns -> silver columns, lineage excluded
    header: bool = False          # CSV with a header line
    folder: bool = False          # a folder of many files
    multi_line: bool = False      # JSON files holding one array each
    partition_by: str | None = None
    file_name: str | None = None  # file name inside a dated delivery folder


CIRCUITS = DatasetSpec(
    "circuits", "csv", schemas.CIRCUITS, header=True, file_name="circuits.csv",
    project=_renamed(("circuitId", "circuit_id"), ("circuitRef", "circuit_ref"), ("name", "name"),
                     ("location", "location"), ("country", "country_race"), ("lat", "latitude"),
                     ("lng", "longitude"), ("alt", "altitude")),
)

CONSTRUCTORS = DatasetSpec(
    "constructors", "json", schemas.CONSTRUCTORS_DDL, file_name="constructors.json",
    project=_renamed(("constructorId", "constructor_id"), ("constructorRef", "constructor_ref"),
                     ("name", "name"), ("nationality", "nationality")),
)

RACES = DatasetSpec(
    "races", "csv", schemas.RACES, header=True, partition_by="race_year", file_name="races.csv",
    project=lambda: [
        F.col("raceId").alias("race_id"), F.col("year").alias("race_year"), F.col("round"),
        F.col("circuitId").alias("circuit_id"), F.col("name"), F.col("date"), F.col("time"),
        race_timestamp("date", "time").alias("race_timestamp"),
    ],
)

DRIVERS = DatasetSpec(
    "drivers", "json", schemas.DRIVERS, file_name="drivers.json",
    project=lambda: [
        F.col("driverId").alias("driver_id"), F.col("driverRef").alias("driver_ref"),
        F.col("number"), F.col("code"),
        full_name(F.col("name.forename"), F.col("name.surname")).alias("name"),
        F.col("dob"), F.col("nationality"),
    ],
)

PIT_STOPS = DatasetSpec(
    "pit_stops", "json", schemas.PIT_STOPS, partition_by="race_id", file_name="pit_stops.json",
    project=_renamed(("raceId", "race_id"), ("driverId", "driver_id"), ("stop", "stop"),
                     ("lap", "lap"), ("time", "time"), ("duration", "duration"),
                     ("milliseconds", "milliseconds")),
)

LAP_TIMES = DatasetSpec(
    "lap_times", "csv", schemas.LAP_TIMES, folder=True,
    project=_renamed(("raceId", "race_id"), ("driverId", "driver_id"), ("lap", "lap"),
                     ("position", "position"), ("time", "time"), ("milliseconds", "milliseconds")),
)

QUALIFYING = DatasetSpec(
    "qualifying", "json", schemas.QUALIFYING, folder=True, multi_line=True,
    project=_renamed(("qualifyId", "qualify_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
                     ("constructorId", "constructor_id"), ("number", "number"),
                     ("position", "position"), ("q1", "q1"), ("q2", "q2"), ("q3", "q3")),
)

RESULTS = DatasetSpec(
    "results", "json", schemas.RESULTS, file_name="results.json",
    project=_renamed(("resultId", "result_id"), ("raceId", "race_id"), ("driverId", "driver_id"),
                     ("constructorId", "constructor_id"), ("number", "number"), ("grid", "grid"),
                     ("position", "position"), ("positionText", "position_text"),
                     ("positionOrder", "position_order"), ("points", "points"), ("laps", "laps"),
                     ("time", "time"), ("milliseconds", "milliseconds"),
                     ("fastestLap", "fastest_lap"), ("rank", "rank"),
                     ("fastestLapTime", "fastest_lap_time"),
                     ("fastestLapSpeed", "fastest_lap_speed")),
)

SPECS = {s.name: s for s in (CIRCUITS, CONSTRUCTORS, RACES, DRIVERS, PIT_STOPS, LAP_TIMES,
                             QUALIFYING, RESULTS)}


def ingestion_time(at: str | None = None) -> Column:
    """The load time stamped on every row: one value per query, or a fixed instant."""
    return F.current_timestamp() if at is None else F.lit(at).cast("timestamp")


def read_raw(spark: SparkSession, spec: DatasetSpec, path: str | list[str]) -> DataFrame:
    """Read a raw source as delivered (one folder or several), adding ``_delivery``
    from each file's dated folder."""
    if spec.file_format == "csv":
        read = readers.read_csv_header if spec.header else readers.read_csv_folder
    else:
        read = readers.read_json_multiline if spec.multi_line else readers.read_json_lines
    return read(spark, path, spec.schema).withColumn("_delivery", readers.delivery_date_of_file())


def to_silver(spec: DatasetSpec, raw: DataFrame, source: str = "", file_date: str | None = None,
              loaded_at: str | None = None) -> DataFrame:
    """Apply a spec's projection and add lineage.

    ``file_date`` wins when given; otherwise the row's delivery folder (column
    ``_delivery``, or a raw ``file_date`` column) is used, and NULL without one.
    """
    if file_date is not None:
        delivery = F.lit(file_date)
    elif "_delivery" in raw.columns:
        delivery = F.col("_delivery")
    elif "file_date" in raw.columns:
        delivery = F.col("file_date")
    else:
        delivery = F.lit(None)
    return raw.select(*spec.project(), F.lit(source).alias("source"),
                      delivery.cast("string").alias("file_date"),
                      ingestion_time(loaded_at).alias("ingestion_date"))


def silver_schema(spark: SparkSession, spec: DatasetSpec) -> StructType:
    """Declared schema of a silver table."""
    return to_silver(spec, spark.createDataFrame([], spec.schema)).schema


def write_silver(df: DataFrame, spec: DatasetSpec, path: str, table: str | None = None,
                 partition_by: str | None = "default") -> None:
    """Replace the silver folder (and, with ``table``, publish it as a catalog table in
    the same write). ``partition_by`` overrides the spec's partition column."""
    part = spec.partition_by if partition_by == "default" else partition_by
    if table:
        save_table(df, table, path=path, partition_by=part)
    elif part:
        write_parquet_partitioned(df, path, part)
    else:
        write_parquet(df, path)


def ingest(spark: SparkSession, spec: DatasetSpec, input_path: str, output_path: str,
           source: str = "", file_date: str | None = None, table: str | None = None,
           partition_by: str | None = "default", loaded_at: str | None = None) -> DataFrame:
    """Read a raw source, convert it and replace the silver table; returns the table
    as read back, with its columns in silver order."""
    silver = to_silver(spec, read_raw(spark, spec, input_path), source, file_date, loaded_at)
    write_silver(silver, spec, output_path, table, partition_by)
    return read_back(spark, output_path, silver.schema)


def read_back(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored silver table read with its declared schema.

    Partition columns take their declared type instead of an inferred one and
    return to their declared place; an empty partitioned table still has a schema.
    """
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def ingest_circuits(spark: SparkSession, bronze_root: str, output_path: str, source: str = "",
                    file_date: str = "2024-07-09", table: str | None = None) -> DataFrame:
    """Load one dated delivery of the circuits file; other deliveries are ignored.

    The delivery folder must exist. With ``table`` the same files are also
    registered as a catalog table, in one write.
    """
    path = readers.dated_delivery_path(spark, bronze_root, file_date)
    return ingest(spark, CIRCUITS, path, output_path, source, file_date, table)
