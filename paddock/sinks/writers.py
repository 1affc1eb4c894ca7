"""Replace-style writers for Parquet folders and catalog tables.

Every write replaces the target, so reruns are idempotent. Partitioned writes
use a rebalance hint on the partition column: each output folder is written by
few tasks, while a hot partition value is still split across several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _rebalanced(df: DataFrame, partition_by: str | list[str] | None) -> DataFrame:
    if not partition_by:
        return df
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    return df.hint("rebalance", *cols)


def write_parquet(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with ``df``."""
    df.write.mode("overwrite").parquet(path)


def write_parquet_partitioned(df: DataFrame, path: str, partition_by: str | list[str]) -> None:
    """Replace a partitioned Parquet folder. Partitions absent from ``df`` are removed
    too: the overwrite is static whatever the session's overwrite mode says."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    (_rebalanced(df, cols).write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy(*cols).parquet(path))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create a catalog database if it does not exist yet."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{where}")


def save_table(df: DataFrame, table: str, path: str | None = None,
               partition_by: str | list[str] | None = None) -> None:
    """Replace a Parquet catalog table. With ``path`` the table is published at that
    folder, so one write serves both readers by path and readers by name."""
    cols = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    writer = _rebalanced(df, cols).write.format("parquet").mode("overwrite")
    if cols:
        writer = writer.option("partitionOverwriteMode", "static").partitionBy(*cols)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(table)
