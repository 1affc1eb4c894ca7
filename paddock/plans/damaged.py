"""Loading of JSON-lines files that may hold damaged lines.

Files are read as text, so that a line that can't be parsed keeps its raw form. Sound lines go to the
silver table, damaged ones with their reason to a quarantine table, and neither changes the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.plans.ingest import DatasetSpec, to_silver
from paddock.sources.readers import delivery_date_of_file


def judged_lines(spark: SparkSession, spec: DatasetSpec, path: str) -> DataFrame:
    """Every line below ``path`` with its delivery, parsed ``row`` and ``outcome``.

    ``unreadable`` is what isn't a complete JSON object, ``wrong_type`` an object with a value that
    doesn't fit its declared type. Missing and null values fit any type.
    """
    schema = StructType([*spec.schema.fields, StructField("_damaged", StringType())])
    lines = spark.read.option("recursiveFileLookup", True).text(path).select("value", delivery_date_of_file().alias("_delivery"))
    parsed = F.try_parse_json("value")
    readable = F.coalesce(F.schema_of_variant(parsed).startswith("OBJECT"), F.lit(False))
    return lines.withColumn("row", F.from_json("value", schema, {"columnNameOfCorruptRecord": "_damaged"})).withColumn(
        "outcome", F.when(~readable, "unreadable").when(F.col("row._damaged").isNotNull(), "wrong_type").otherwise("loaded"))


def load_damaged(spark: SparkSession, spec: DatasetSpec, path: str, silver_path: str, quarantine_path: str) -> DataFrame:
    """Replace the silver and the quarantine table by the lines below ``path``; returns how many
    lines of each delivery had which outcome, counted from what was stored."""
    lines = judged_lines(spark, spec, path)
    sound = lines.where("outcome = 'loaded'").select("row.*", "_delivery").drop("_damaged")
    to_silver(spec, sound).write.mode("overwrite").parquet(silver_path)
    lines.where("outcome != 'loaded'").select(F.col("_delivery").alias("file_date"), F.col("outcome").alias("reason"),
                                              F.col("value").alias("line")).write.mode("overwrite").parquet(quarantine_path)
    stored = spark.read.parquet(silver_path).select("file_date", F.lit("loaded").alias("outcome")).unionByName(
        spark.read.parquet(quarantine_path).select("file_date", F.col("reason").alias("outcome")))
    return stored.groupBy("file_date", "outcome").agg(F.count("*").alias("lines"))
