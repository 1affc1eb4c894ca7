"""Loading the raw tables as captured in Parquet (``<tables_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paddock.sources.readers import read_table


def load(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    """The named raw tables, in order."""
    return [read_table(spark, tables_dir, n) for n in names]


def job(fn, *names: str):
    """Turn ``fn(*tables)`` into a job ``(spark, tables_dir)`` reading the named raw tables."""
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(*load(spark, tables_dir, *names))
    run.__name__ = f"{fn.__name__}_job"
    run.__qualname__ = run.__name__
    run.__doc__ = fn.__doc__
    return run
