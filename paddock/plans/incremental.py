"""Incremental loading of dated deliveries into keyed silver tables.

A keyed table is plain Parquet with one partition per delivery, holding the delivery's
rows. The current table is the latest row of every key, one shuffle on the key. So the
cost of a load grows with the delivery, not with the table; applying a delivery again replaces its own
partition with the same rows; and one that arrives after later-dated ones is merged like any other.

Pending deliveries are applied one at a time in date order, each recorded once it is
written. A restart applies every delivery that isn't recorded.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paddock.operators.latest import latest_rows
from paddock.plans.gold import DRIVER_STANDING_KEYS, build_race_results, driver_standings, standings
from paddock.plans.ingest import SPECS, DatasetSpec, read_raw
from paddock.session import new_run_dir
from paddock.sources.readers import delivery_folders, path_exists

LOG_SCHEMA = StructType([StructField("file_date", StringType(), False),
                         StructField("applied_at", StringType(), False)])


@dataclass(frozen=True)
class KeyedTable:
    """A silver table maintained by key from dated deliveries of one source."""

    spec: DatasetSpec
    keys: tuple[str, ...]
    root: str

    @property
    def rows(self) -> str:
        return f"{self.root}/rows"

    @property
    def log(self) -> str:
        return f"{self.root}/_log"


def results_table(root: str) -> KeyedTable:
    return KeyedTable(SPECS["results"], ("result_id",), root)


def pit_stops_table(root: str) -> KeyedTable:
    return KeyedTable(SPECS["pit_stops"], ("race_id", "driver_id", "stop"), root)


def qualifying_table(root: str) -> KeyedTable:
    return KeyedTable(SPECS["qualifying"], ("qualify_id",), root)


def lap_times_table(root: str) -> KeyedTable:
    return KeyedTable(SPECS["lap_times"], ("race_id", "driver_id", "lap"), root)


def available_deliveries(spark: SparkSession, bronze_root: str) -> list[str]:
    """Delivery dates present below a source folder, oldest first."""
    return sorted(delivery_folders(spark, bronze_root))


def completed_deliveries(spark: SparkSession, log: str) -> list[str]:
    """Deliveries recorded in a log folder, oldest first."""
    if not path_exists(spark, log):
        return []
    return sorted(r.file_date for r in spark.read.schema(LOG_SCHEMA).parquet(log)
                  .select("file_date").distinct().collect())


def _record(spark: SparkSession, log: str, deliveries: list[str]) -> None:
    done = spark.range(0, 1, 1, 1).select(F.explode(F.array(*map(F.lit, deliveries))).alias("file_date"))
    (done.select("file_date", F.date_format(F.current_timestamp(), "yyyy-MM-dd HH:mm:ss").alias("applied_at"))
     .write.mode("append").parquet(log))


def apply_deliveries(spark: SparkSession, table: KeyedTable, bronze_root: str,
                     deliveries: list[str] | None = None, per_job: int = 1,
                     folders: dict[str, str] | None = None) -> list[str]:
    """Apply deliveries in date order; returns the ones applied by this call.

    Without ``deliveries``, every available delivery that isn't recorded is
    applied, whatever its date. Named deliveries are (re)applied even if already recorded.
    ``per_job`` is how many deliveries one Spark job writes, for loading a long history;
    they are recorded in the log only after their data is written. ``folders`` are those of the
    deliveries by date, if already listed.
    """
    folders = folders or delivery_folders(spark, bronze_root)
    if deliveries is None:
        deliveries = sorted(set(folders) - set(completed_deliveries(spark, table.log)))
    deliveries = sorted(deliveries)
    for start in range(0, len(deliveries), per_job):
        chunk = deliveries[start:start + per_job]
        rows = read_raw(spark, table.spec, [folders[d] for d in chunk]).select(
            *table.spec.project(), F.col("_delivery").alias("file_date"))
        # Written as they come, without a shuffle: readers pick one row per key, so copies do no harm.
        if len(chunk) == 1:
            rows.drop("file_date").write.mode("overwrite").parquet(f"{table.rows}/file_date={chunk[0]}")
        else:
            (rows.hint("rebalance", "file_date").write.mode("overwrite")
             .option("partitionOverwriteMode", "dynamic").partitionBy("file_date").parquet(table.rows))
        _record(spark, table.log, chunk)
    return deliveries


def delivered_rows(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The rows of all applied deliveries."""
    schema = _row_schema(spark, table)
    if not path_exists(spark, table.rows):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table.rows).select(*schema.names)


def current(spark: SparkSession, table: KeyedTable) -> DataFrame:
    """The table as of all applied deliveries: per key, the latest delivery's row."""
    return latest_rows(delivered_rows(spark, table), table.keys)


def _row_schema(spark: SparkSession, table: KeyedTable) -> StructType:
    empty = spark.createDataFrame([], table.spec.schema)
    cols = empty.select(*table.spec.project(), F.lit(None).cast("string").alias("file_date"))
    return cols.schema


# -- standings kept current by season ----------------------------------------------

def refresh_standings(spark: SparkSession, results: KeyedTable, standings_path: str,
                      races: DataFrame, circuits: DataFrame, drivers: DataFrame,
                      constructors: DataFrame, bronze_root: str,
                      deliveries: list[str] | None = None) -> list[int | None]:
    """Apply pending results deliveries (or the named ones) and rewrite, for one delivery after
    the other, the gold driver standings of the seasons whose results it changed; returns the
    rewritten seasons.

    Standings are stored partitioned by season, and only changed seasons are
    overwritten; a season that lost its last result becomes empty. The standings have
    a log of their own, so a stop after results were loaded leaves their seasons due
    for the next call. What each new delivery changes is computed for all of them together, so
    that the results are not read again for every delivery.
    """
    log = f"{standings_path.rstrip('/')}_log"
    loaded, shown = completed_deliveries(spark, results.log), set(completed_deliveries(spark, log))
    folders = delivery_folders(spark, bronze_root)
    if deliveries is None:
        deliveries = [d for d in folders if d not in set(loaded)]
    masters = (races, circuits, drivers, constructors)
    rewritten: set[int | None] = set()

    new = [d for d in deliveries if d not in shown]
    if new:
        apply_deliveries(spark, results, bronze_root, new, folders=folders)
    due = sorted({*new, *loaded} - shown)
    if due:
        rewritten |= _show_in_turn(spark, results, standings_path, log, due, masters)
    for delivery in sorted(set(deliveries) & shown):
        # Rows that a delivery held before it is applied again may be gone afterwards.
        left = _seasons_held(spark, results, delivery, races)
        apply_deliveries(spark, results, bronze_root, [delivery], folders=folders)
        found = left | _seasons_held(spark, results, delivery, races)
        _write_seasons(spark, results, standings_path, found, *masters)
        _record(spark, log, [delivery])
        rewritten |= found
    return list(rewritten)


def _seasons_held(spark: SparkSession, results: KeyedTable, delivery: str, races: DataFrame) -> set[int | None]:
    """Seasons of all versions of the results that a delivery holds."""
    versions = delivered_rows(spark, results)
    delivered = versions.where(F.col("file_date") == delivery).select("result_id").distinct()
    # NULL ids are one key of the table, as in its merge.
    touched = versions.alias("v").join(delivered.alias("d"), F.expr("v.result_id <=> d.result_id"), "left_semi")
    return {r.race_year for r in touched.select("race_id").distinct().join(races, "race_id")
            .select("race_year").distinct().collect()}


def _result_spans(versions: DataFrame, due: list[str]) -> DataFrame:
    """The result versions that count at some time while the ``due`` deliveries are added in turn.

    A version counts from ``step`` (0: before the first due delivery, 1: with it) until the step
    ``until`` that brings a later-dated one. ``was`` is the version that it replaced.
    """
    row = F.struct(*[c for c in versions.columns if c != "file_date"])
    later = Window.partitionBy("result_id").orderBy(F.desc("file_date")).rowsBetween(Window.unboundedPreceding, -1)
    step = F.array_position(F.array(*map(F.lit, due)), F.col("file_date")).cast("int")
    return (versions.withColumn("step", step).withColumn("until", F.min("step").over(later))
            .where("until IS NULL OR until > step")
            .withColumn("now", row).withColumn("was", F.lag("now").over(Window.partitionBy("result_id").orderBy("step"))))


def _show_in_turn(spark: SparkSession, results: KeyedTable, standings_path: str, log: str, due: list[str],
                  masters: tuple[DataFrame, DataFrame, DataFrame, DataFrame]) -> set[int | None]:
    """Rewrite the changed seasons of one loaded delivery after the other; returns them."""
    spans = _result_spans(delivered_rows(spark, results), due)
    changed = spans.where("step > 0 AND NOT now <=> was").select(
        "step", F.explode(F.array("now.race_id", "was.race_id")).alias("race_id")).distinct()
    # At most one row per delivery and season, however many results there are.
    seasons = [(due[r.step - 1], r.step, r.race_year) for r in changed.join(masters[0], "race_id")
               .select("step", "race_year").distinct().collect()]
    after = spark.createDataFrame(seasons, "delivery string, at int, season int")
    rr = build_race_results(spans, *masters, created_at=F.lit(None).cast("timestamp"), keep=("step", "until"))
    counted = rr.join(F.broadcast(after), F.expr("race_year <=> season AND at >= step AND (until IS NULL OR at < until)"))
    table = standings(counted, ["delivery", *DRIVER_STANDING_KEYS], ["delivery", "race_year"])
    computed = new_run_dir(spark, "standings-due")
    table.hint("rebalance", "delivery").write.partitionBy("delivery").parquet(computed)
    stored = spark.read.schema(table.schema).parquet(computed)
    filled = {(r.delivery, r.race_year) for r in stored.select("delivery", "race_year").distinct().collect()}

    schema = table.drop("delivery").schema
    for delivery in due:
        found = {season for date, _, season in seasons if date == delivery}
        kept = {season for season in found if (delivery, season) in filled}
        if kept:
            _replace_seasons(spark.read.schema(schema).parquet(f"{computed}/delivery={delivery}"), standings_path)
        _empty_seasons(spark, standings_path, found - kept, schema)
        _record(spark, log, [delivery])
    return {season for _, _, season in seasons}


def _replace_seasons(table: DataFrame, standings_path: str) -> None:
    """Overwrite the stored standings of the seasons in ``table``, and of no others."""
    (table.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("race_year").parquet(standings_path))


def _empty_seasons(spark: SparkSession, standings_path: str, seasons: set[int | None], schema: StructType) -> None:
    nothing = spark.createDataFrame([], schema).drop("race_year")
    for year in seasons:
        folder = "__HIVE_DEFAULT_PARTITION__" if year is None else year
        nothing.write.mode("overwrite").parquet(f"{standings_path}/race_year={folder}")


def _write_seasons(spark: SparkSession, results: KeyedTable, standings_path: str, seasons: set[int | None],
                   races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame) -> None:
    """Replace the stored standings of ``seasons`` by those of the current results."""
    if not seasons:
        return
    # Races without a season form their own (NULL) season partition.
    in_scope = F.col("race_year").isin([y for y in seasons if y is not None])
    if None in seasons:
        in_scope = in_scope | F.col("race_year").isNull()
    rr = build_race_results(current(spark, results), races.where(in_scope), circuits, drivers,
                            constructors, created_at=F.lit(None).cast("timestamp"))
    table = driver_standings(rr)
    _replace_seasons(table, standings_path)
    filled = {r.race_year for r in rr.select("race_year").distinct().collect()}
    _empty_seasons(spark, standings_path, seasons - filled, table.schema)
