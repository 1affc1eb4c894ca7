"""Driver name search, ignoring case, accents and surrounding or repeated spaces."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.text import fold_text, fold_text_column
from paddock.sources.tables import load

DEFAULT_QUERY = "  oskar  VELLAMIR "


def search_drivers(drivers: DataFrame, query: str) -> DataFrame:
    """Drivers whose folded full name (a NULL part counts as empty) contains the
    folded query; an empty query matches everyone. Letters without a Unicode
    decomposition, such as ``ø``, are not folded."""
    needle = fold_text(query or "")
    full = F.concat(F.coalesce(F.col("name.forename"), F.lit("")), F.lit(" "),
                    F.coalesce(F.col("name.surname"), F.lit("")))
    matched = drivers.where(fold_text_column(full).contains(F.lit(needle)))
    return matched.select(F.col("driverId").alias("driver_id"), F.col("name.forename").alias("forename"),
                          F.col("name.surname").alias("surname"), F.col("driverRef").alias("driver_ref"),
                          "nationality")


def driver_name_search_job(spark: SparkSession, tables_dir: str, query: str = DEFAULT_QUERY) -> DataFrame:
    """Drivers matching ``query``."""
    (drivers,) = load(spark, tables_dir, "drivers")
    return search_drivers(drivers, query)
