"""Data-quality reports over the raw tables as delivered.

Each report is one or a few aggregations per table; per-rule and per-column
counts are computed in a single pass over a table and then unpivoted, so a
table is scanned once however many rules or columns are checked. Dimension
keys for "unknown key" checks are deduplicated before the (left) join, so a
repeated dimension row cannot multiply fact rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from paddock.functions.columns import MISSING_TEXT, is_placeholder, ms_to_clock
from paddock.sources.schemas import NATURAL_KEYS
from paddock.sources.tables import job, load

FACT_TABLES = ("results", "qualifying", "pit_stops", "lap_times")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _known(dim: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL key values of a dimension, flagged as known."""
    return (dim.select(F.col(column).alias("_k")).where(F.col("_k").isNotNull()).distinct()
            .withColumn("_known", F.lit(True)))


def _flag_unknown(df: DataFrame, column: str, dim: DataFrame, dim_column: str, flag: str) -> DataFrame:
    known = _known(dim, dim_column).withColumnRenamed("_known", flag)
    return (df.join(known, df[column] == known["_k"], "left").drop("_k")
            .withColumn(flag, F.col(column).isNotNull() & F.col(flag).isNull()))


# -- references -----------------------------------------------------------------

REFERENCES = [
    ("results", "raceId", "races", "raceId"),
    ("qualifying", "raceId", "races", "raceId"),
    ("pit_stops", "raceId", "races", "raceId"),
    ("lap_times", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("qualifying", "driverId", "drivers", "driverId"),
    ("pit_stops", "driverId", "drivers", "driverId"),
    ("lap_times", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("qualifying", "constructorId", "constructors", "constructorId"),
    ("races", "circuitId", "circuits", "circuitId"),
]


def orphan_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose foreign key is NULL or points to nothing, for every reference.

    Both problems are reported for every reference, zero counts included.
    Distinct offending keys are counted after a per-key pre-aggregation, so a
    hot key value costs one row per task.
    """
    frames = []
    for table, column, dim, dim_column in REFERENCES:
        per_key = tables[table].groupBy(F.col(column).alias("key")).agg(F.count(F.lit(1)).alias("n"))
        known = _known(tables[dim], dim_column)
        flagged = per_key.join(known, per_key["key"] == known["_k"], "left")
        agg = flagged.agg(
            F.coalesce(F.sum(F.when(F.col("key").isNull(), F.col("n"))), F.lit(0)).alias("null_rows"),
            F.coalesce(F.sum(F.when(F.col("key").isNotNull() & F.col("_known").isNull(), F.col("n"))),
                       F.lit(0)).alias("unknown_rows"),
            F.count_if(F.col("key").isNotNull() & F.col("_known").isNull()).alias("unknown_keys"))
        frames.append(agg.select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.explode(F.array(
                F.struct(F.lit("null").alias("problem"), F.col("null_rows").cast("long").alias("bad_rows"),
                         F.lit(0).cast("long").alias("distinct_keys")),
                F.struct(F.lit("unknown").alias("problem"),
                         F.col("unknown_rows").cast("long").alias("bad_rows"),
                         F.col("unknown_keys").cast("long").alias("distinct_keys")))).alias("p"),
        ).select("table_name", "column_name", "p.*"))
    return _union(frames)


def duplicate_key_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated natural keys and exact duplicate rows per raw table.

    NULL counts as a key value; whole rows compare NULL equal to NULL.
    """
    frames = []
    for table, keys in NATURAL_KEYS.items():
        # Rows meet by key once; whole rows are counted there and rolled up to their key.
        df = tables[table].repartition(*keys)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
        per_key = per_row.groupBy(*keys).agg(F.sum("copies").alias("n"), F.count(F.lit(1)).alias("versions"))
        stats = per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("total_rows"),
            F.count(F.lit(1)).alias("distinct_keys"),
            F.count_if(F.col("n") > 1).alias("repeated_keys"),
            F.coalesce(F.sum("versions"), F.lit(0)).alias("distinct_rows"))
        frames.append(stats.select(
            F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"),
            F.col("total_rows").cast("long"), F.col("distinct_keys").cast("long"),
            F.col("repeated_keys").cast("long"),
            (F.col("total_rows") - F.col("distinct_rows")).cast("long").alias("surplus_copies")))
    return _union(frames)


def hot_key_report(tables: dict[str, DataFrame], min_share: float = 0.01) -> DataFrame:
    """Join-key values holding at least ``min_share`` of their table's rows.

    Counting per value is a partial-then-final aggregation, so the hot values
    themselves never gather in one task; each table's row count is one scalar.
    """
    checks = [(t, c) for t in FACT_TABLES for c in ("raceId", "driverId")]
    checks += [("results", "constructorId"), ("qualifying", "constructorId"), ("races", "circuitId")]
    totals = {t: tables[t].count() for t in {t for t, _ in checks}}
    frames = []
    for table, column in checks:
        total = totals[table]
        counts = tables[table].groupBy(F.col(column).alias("k")).agg(F.count(F.lit(1)).alias("rows"))
        frames.append(counts.where(F.col("rows") >= F.lit(min_share * total)).select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
            F.col("k").cast("string").alias("key_value"), "rows",
            (F.col("rows") / F.lit(total)).alias("share")))
    return _union(frames)


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, NULLs, placeholders (``\\N`` or empty text) and exact distinct values of
    every top-level column (driver names as ``name.forename`` and ``name.surname``).

    Each table is unpivoted to (column, value-as-typed-text) pairs and counted
    per pair first, so one aggregation serves all columns and distinct counts
    need no per-column pass.
    """
    frames = []
    for table in ("circuits", "constructors", "drivers", "races", "results", "qualifying",
                  "pit_stops", "lap_times"):
        df = tables[table]
        cols: list[tuple[str, Column, bool]] = []
        for field in df.schema.fields:
            if isinstance(field.dataType, StructType):
                for sub in field.dataType.fields:
                    cols.append((f"{field.name}.{sub.name}", F.col(f"{field.name}.{sub.name}"),
                                 isinstance(sub.dataType, StringType)))
            else:
                cols.append((field.name, F.col(field.name), isinstance(field.dataType, StringType)))
        rows = df.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("column_name"),
                     col.cast("string").alias("value"),
                     (is_placeholder(col) if text else F.lit(False)).alias("placeholder"))
            for name, col, text in cols])).alias("c")).select("c.*")
        per_value = rows.groupBy("column_name", "value").agg(
            F.count(F.lit(1)).alias("n"), F.max("placeholder").alias("placeholder"))
        agg = per_value.groupBy("column_name").agg(
            F.sum("n").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("nulls"),
            F.coalesce(F.sum(F.when(F.col("placeholder"), F.col("n"))), F.lit(0)).alias("placeholders"),
            F.count("value").alias("distinct_values"))
        frames.append(agg.select(F.lit(table).alias("table_name"), "column_name",
                                 *[F.col(c).cast("long").alias(c) for c in
                                   ("rows", "nulls", "placeholders", "distinct_values")]))
    return _union(frames)


# -- validation ------------------------------------------------------------------

QUARANTINE_REASONS = ("null_constructor", "null_driver", "null_points", "null_race",
                      "position_mismatch", "unknown_constructor", "unknown_driver", "unknown_race")


def _validated_results(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Every delivered result (all source columns) with the sorted reasons it fails."""
    df = _flag_unknown(results, "raceId", races, "raceId", "unknown_race")
    df = _flag_unknown(df, "driverId", drivers, "driverId", "unknown_driver")
    df = _flag_unknown(df, "constructorId", constructors, "constructorId", "unknown_constructor")
    pos, text = F.col("position"), F.col("positionText")
    checks = {
        "null_race": F.col("raceId").isNull(),
        "null_driver": F.col("driverId").isNull(),
        "null_constructor": F.col("constructorId").isNull(),
        "unknown_race": F.col("unknown_race"),
        "unknown_driver": F.col("unknown_driver"),
        "unknown_constructor": F.col("unknown_constructor"),
        "null_points": F.col("points").isNull(),
        "position_mismatch": F.when(pos.isNotNull(), ~text.eqNullSafe(pos.cast("string")))
        .otherwise(F.coalesce(text.rlike("^[0-9]+$"), F.lit(False))),
    }
    reasons = F.array_sort(F.filter(
        F.array(*[F.when(cond, F.lit(name)) for name, cond in checks.items()]),
        lambda r: r.isNotNull()))
    return df.withColumn("reasons", reasons).select(*results.columns, "reasons")


def results_quarantine(results: DataFrame, races: DataFrame, drivers: DataFrame,
                       constructors: DataFrame) -> DataFrame:
    """Every delivered result with its validity and the sorted reasons it fails."""
    out = _validated_results(results, races, drivers, constructors)
    return out.select(F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
                      F.col("driverId").alias("driver_id"),
                      F.col("constructorId").alias("constructor_id"), "file_date",
                      (F.size("reasons") == 0).alias("valid"), "reasons")


def write_quarantine(spark: SparkSession, results: DataFrame, races: DataFrame, drivers: DataFrame,
                     constructors: DataFrame, silver_path: str, quarantine_path: str) -> DataFrame:
    """Write valid results to the silver results table and failing ones, with their
    reasons, to a quarantine table; returns both read back as one validity report
    (valid plus quarantined rows equal the input rows).

    The validated rows are stored once and both tables are written from that
    stored copy, so each input row lands in exactly one of them.
    """
    from paddock.plans.ingest import SPECS, to_silver

    checked_path = f"{quarantine_path}_checked"
    _validated_results(results, races, drivers, constructors).write.mode("overwrite").parquet(checked_path)
    checked = spark.read.parquet(checked_path)
    valid = checked.where(F.size("reasons") == 0).drop("reasons")
    to_silver(SPECS["results"], valid).write.mode("overwrite").parquet(silver_path)
    checked.where(F.size("reasons") > 0).write.mode("overwrite").parquet(quarantine_path)
    good = spark.read.parquet(silver_path).select(
        "result_id", "race_id", "driver_id", "constructor_id", "file_date",
        F.lit(True).alias("valid"), F.array().cast("array<string>").alias("reasons"))
    bad = spark.read.parquet(quarantine_path).select(
        F.col("resultId").alias("result_id"), F.col("raceId").alias("race_id"),
        F.col("driverId").alias("driver_id"), F.col("constructorId").alias("constructor_id"),
        "file_date", F.lit(False).alias("valid"), "reasons")
    return good.unionByName(bad)


def results_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate every delivered result, writing the silver and quarantine tables in
    a fresh folder below the shared folder; returns the validity report."""
    from paddock.session import new_run_dir

    root = new_run_dir(spark, "quarantine")
    results, races, drivers, constructors = load(spark, tables_dir, "results", "races", "drivers",
                                                 "constructors")
    return write_quarantine(spark, results, races, drivers, constructors, f"{root}/silver/results",
                            f"{root}/quarantine/results")


LAP_RULES = ("missing_time", "null_milliseconds", "null_position", "nonpositive_milliseconds",
             "time_mismatch", "unknown_race", "unknown_driver")


def lap_times_validation(lap_times: DataFrame, races: DataFrame, drivers: DataFrame) -> DataFrame:
    """Rows failing each lap-time rule (a row may fail several), one row per rule."""
    df = _flag_unknown(lap_times, "raceId", races, "raceId", "unknown_race")
    df = _flag_unknown(df, "driverId", drivers, "driverId", "unknown_driver")
    time, ms = F.col("time"), F.col("milliseconds")
    time_present = time.isNotNull() & (time != MISSING_TEXT)
    rules = {
        "missing_time": ~time_present,
        "null_milliseconds": ms.isNull(),
        "null_position": F.col("position").isNull(),
        "nonpositive_milliseconds": ms <= 0,
        "time_mismatch": time_present & ms.isNotNull() & (time != ms_to_clock(ms)),
        "unknown_race": F.col("unknown_race") | F.col("raceId").isNull(),
        "unknown_driver": F.col("unknown_driver") | F.col("driverId").isNull(),
    }
    counts = df.agg(F.count(F.lit(1)).alias("total_rows"),
                    *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in rules.items()])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(n).alias("rule"), F.col(n).alias("failing_rows")) for n in rules])).alias("r"),
        "total_rows").select("r.rule", "r.failing_rows", "total_rows")


# -- deliveries -------------------------------------------------------------------

FIRST_DELIVERY = "2021-03-21"


def delivery_lateness_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Per fact table and delivery: rows, rows later than their due delivery, and
    rows whose natural key already arrived in an earlier delivery.

    A race's due delivery is the first one (2021-03-21) for races before it, else
    the first Sunday strictly after the race.
    """
    races = tables["races"].select("raceId", "date")
    due = F.when(F.col("date") < F.lit(FIRST_DELIVERY).cast("date"), F.lit(FIRST_DELIVERY)) \
        .otherwise(F.date_format(F.next_day("date", "Sun"), "yyyy-MM-dd"))
    frames = []
    for table in FACT_TABLES:
        keys = list(NATURAL_KEYS[table])
        df = tables[table]
        first_date = F.min("file_date").over(Window.partitionBy(*keys))
        with_first = df.select("raceId", "file_date", first_date.alias("first_date"))
        with_due = with_first.join(races, "raceId", "left").withColumn("due", due)
        frames.append(with_due.groupBy("file_date").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("due").isNotNull() & (F.col("file_date") > F.col("due"))).alias("late_rows"),
            F.count_if(F.col("first_date") < F.col("file_date")).alias("redelivered_rows"),
        ).select(F.lit(table).alias("table_name"), "file_date", "rows", "late_rows",
                 "redelivered_rows"))
    return _union(frames)


def results_correction_audit(results: DataFrame) -> DataFrame:
    """Results re-delivered with changed values: first and latest version side by side."""
    value_cols = [c for c in results.columns if c != "file_date"]
    versions = results.groupBy(*value_cols).agg(F.min("file_date").alias("fd"))
    counted = versions.groupBy("resultId").agg(F.count(F.lit(1)).alias("versions")) \
        .where(F.col("versions") >= 2)
    span = results.groupBy("resultId").agg(
        F.min(F.struct("file_date", "points", "positionText")).alias("first"),
        F.max(F.struct("file_date", "points", "positionText")).alias("latest"))
    return counted.join(span, "resultId").select(
        F.col("resultId").alias("result_id"), "versions",
        F.col("first.file_date").alias("first_file_date"),
        F.col("latest.file_date").alias("latest_file_date"),
        F.col("first.points").alias("first_points"), F.col("latest.points").alias("latest_points"),
        F.col("first.positionText").alias("first_position_text"),
        F.col("latest.positionText").alias("latest_position_text"))


# -- jobs over captured raw tables ---------------------------------------------------

ALL_RAW = ("circuits", "constructors", "drivers", "races", "results", "qualifying", "pit_stops",
           "lap_times")


def _all_tables(fn, *names: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(dict(zip(names, load(spark, tables_dir, *names))))
    run.__name__ = f"{fn.__name__}_job"
    run.__doc__ = fn.__doc__
    return run


orphan_key_report_job = _all_tables(orphan_key_report, *ALL_RAW)
duplicate_key_report_job = _all_tables(duplicate_key_report, *ALL_RAW)
hot_key_report_job = _all_tables(hot_key_report, "results", "lap_times", "pit_stops", "qualifying",
                                 "races")
column_profile_job = _all_tables(column_profile, *ALL_RAW)
delivery_lateness_report_job = _all_tables(delivery_lateness_report, "results", "qualifying",
                                           "pit_stops", "lap_times", "races")
lap_times_validation_job = job(lap_times_validation, "lap_times", "races", "drivers")
results_correction_audit_job = job(results_correction_audit, "results")
