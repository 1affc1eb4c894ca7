"""Versioned history of the circuit master across dated deliveries.

Each circuit delivery is a full copy of the track master. Merging a delivery
into the history compares each delivered circuit with its current version: a
changed attribute (exact text, NULL equal to NULL) closes the current version
on the delivery date and opens a new one; an unchanged circuit keeps its
version, and a circuit missing from a delivery keeps its version open.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from paddock.session import new_run_dir
from paddock.sources.readers import read_table
from paddock.sources.schemas import CIRCUITS

ATTRIBUTES = ("circuitRef", "name", "location", "country", "lat", "lng", "alt", "url")
_RENAMED = {"circuitId": "circuit_id", "circuitRef": "circuit_ref"}

HISTORY_SCHEMA = StructType(
    [StructField(_RENAMED.get(f.name, f.name), f.dataType, True) for f in CIRCUITS.fields]
    + [StructField("valid_from", StringType(), True), StructField("valid_to", StringType(), True),
       StructField("is_current", BooleanType(), True)])
HISTORY_COLUMNS = HISTORY_SCHEMA.fieldNames()


def _attr(name: str) -> str:
    return _RENAMED.get(name, name)


def _differs(left: str, right: str) -> Column:
    return reduce(lambda a, b: a | b, [~F.col(f"{left}.{_attr(a)}").eqNullSafe(F.col(f"{right}.{a}"))
                                       for a in ATTRIBUTES])


def merge_delivery(history: DataFrame, delivery: DataFrame, file_date: str) -> DataFrame:
    """History after merging one delivery (raw circuit rows of ``file_date``)."""
    cur = history.where(F.col("is_current")).alias("c")
    old = history.where(~F.col("is_current"))
    new = delivery.alias("n")
    joined = cur.join(new, F.col("c.circuit_id") == F.col("n.circuitId"), "full")
    has_cur, has_new = F.col("c.circuit_id").isNotNull(), F.col("n.circuitId").isNotNull()
    changed = has_new & (~has_cur | _differs("c", "n"))
    current_cols = [F.col(f"c.{c}").alias(c) for c in HISTORY_COLUMNS]
    kept = joined.where(has_cur & ~changed).select(*current_cols)
    closed = joined.where(has_cur & changed).select(
        *[F.col(f"c.{c}").alias(c) for c in HISTORY_COLUMNS[:-2]],
        F.lit(file_date).alias("valid_to"), F.lit(False).alias("is_current"))
    opened = joined.where(changed).select(
        F.col("n.circuitId").alias("circuit_id"), *[F.col(f"n.{a}").alias(_attr(a)) for a in ATTRIBUTES],
        F.lit(file_date).alias("valid_from"), F.lit(None).cast("string").alias("valid_to"),
        F.lit(True).alias("is_current"))
    return old.select(*HISTORY_COLUMNS).unionByName(kept).unionByName(closed).unionByName(opened)


def build_history(spark: SparkSession, circuits: DataFrame, folder: str) -> DataFrame:
    """Merge every delivery of ``circuits`` in date order, storing the history after
    each one below ``folder`` (so each step reads a stored table, not a growing plan)."""
    dates = sorted(r.file_date for r in circuits.select("file_date").distinct().collect())
    history = spark.createDataFrame([], HISTORY_SCHEMA)
    for i, d in enumerate(dates):
        step = merge_delivery(history, circuits.where(F.col("file_date") == d), d)
        path = f"{folder}/after={d}"
        step.write.mode("overwrite").parquet(path)
        history = spark.read.schema(HISTORY_SCHEMA).parquet(path)
    return history


def circuits_history_versions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Versioned circuit history over all deliveries of the circuits table."""
    circuits = read_table(spark, tables_dir, "circuits")
    return build_history(spark, circuits, new_run_dir(spark, "circuit-history"))
