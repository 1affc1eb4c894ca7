"""The layered championship pipeline: bronze files -> silver Parquet -> gold tables.

:class:`Layers` names the folders and catalog database of one deployment. The
jobs here read inputs, write every table with replace semantics (so a rerun or
a restart after a failure converges to the same tables) and return what they
wrote, read back from storage.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.plans import gold
from paddock.plans.ingest import (SPECS, ingest, ingest_circuits, read_back, silver_schema, to_silver,
                                   write_silver)
from paddock.session import new_run_dir
from paddock.sinks.writers import ensure_database, save_table
from paddock.sources.readers import read_table

# The circuits delivery the gold tables are built on.
GOLD_CIRCUITS_DELIVERY = "2024-07-09"

SILVER_TABLES = ("circuits", "constructors", "races", "drivers", "pit_stops", "lap_times",
                 "qualifying", "results")
GOLD_INPUTS = ("results", "races", "circuits", "drivers", "constructors")


@dataclass(frozen=True)
class Layers:
    """Folders of the three layers and the catalog database of the gold tables."""

    root: str
    database: str = "championship"

    def silver(self, name: str) -> str:
        return f"{self.root}/silver/{name}"

    def gold(self, name: str) -> str:
        return f"{self.root}/gold/{name}"

    def table(self, name: str) -> str:
        return f"`{self.database}`.`{name}`"

    @classmethod
    def fresh(cls, spark: SparkSession, label: str) -> "Layers":
        """Layers in a new folder below the shared folder, with their own database."""
        root = new_run_dir(spark, label)
        return cls(root, database=f"championship_{root.rsplit('-', 1)[-1]}")


def read_silver(spark: SparkSession, layers: Layers, name: str) -> DataFrame:
    """A silver table by path, with partition columns restored to their place."""
    return read_back(spark, layers.silver(name), silver_schema(spark, SPECS[name]))


def silver_from_tables(spark: SparkSession, tables_dir: str, layers: Layers,
                       names: tuple[str, ...] = SILVER_TABLES, source: str = "",
                       circuits_delivery: str = GOLD_CIRCUITS_DELIVERY) -> None:
    """Build silver tables from raw tables already captured as Parquet.

    Same conversion as the file ingest; each row keeps the delivery it came in.
    Circuits keep one delivery only.
    """
    def build(name: str) -> None:
        raw = read_table(spark, tables_dir, name)
        file_date = None
        if name == "circuits":
            raw = raw.where(F.col("file_date") == circuits_delivery)
            file_date = circuits_delivery
        write_silver(to_silver(SPECS[name], raw, source, file_date), SPECS[name], layers.silver(name))

    run_concurrently(build, names)


def run_concurrently(fn, items) -> list:
    """Run independent Spark jobs from a thread pool, so small tables share the
    cluster instead of running one after another; re-raises the first failure."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        return list(pool.map(fn, items))


def read_race_results(spark: SparkSession, layers: Layers) -> DataFrame:
    """The stored gold race results, read by path, so a later session finds them too."""
    empty = [spark.createDataFrame([], silver_schema(spark, SPECS[name])) for name in GOLD_INPUTS]
    return read_back(spark, layers.gold("race_results"), gold.build_race_results(*empty).schema)


def write_race_results(spark: SparkSession, layers: Layers) -> DataFrame:
    """Build gold race results from the five silver tables and replace the catalog
    table, stored partitioned by season. Returns the table as stored."""
    rr = gold.build_race_results(*(read_silver(spark, layers, n) for n in GOLD_INPUTS))
    ensure_database(spark, layers.database, f"{layers.root}/gold")
    save_table(rr, layers.table("race_results"), path=layers.gold("race_results"),
               partition_by="race_year")
    return spark.table(layers.table("race_results")).select(*gold.RACE_RESULTS_COLUMNS)


def write_standings(spark: SparkSession, layers: Layers, kind: str) -> DataFrame:
    """Rank ``driver`` or ``constructor`` standings for all seasons from gold race
    results and replace their own catalog table."""
    rr = read_race_results(spark, layers)
    ensure_database(spark, layers.database, f"{layers.root}/gold")
    build = gold.driver_standings if kind == "driver" else gold.constructor_standings
    name = f"{kind}_standings"
    table = build(rr)
    save_table(table, layers.table(name), path=layers.gold(name))
    return spark.table(layers.table(name)).select(*table.columns)


def both_standings(spark: SparkSession, layers: Layers) -> tuple[DataFrame, DataFrame]:
    """Write driver and constructor standings as two concurrent jobs."""
    drivers, teams = run_concurrently(lambda kind: write_standings(spark, layers, kind),
                                      ("driver", "constructor"))
    return drivers, teams


def rebuild_gold(spark: SparkSession, layers: Layers) -> DataFrame:
    """Replace all gold tables from the stored silver tables, without raw files.

    Returns per gold table and season the number of rows, points and wins, in which the
    three tables agree.
    """
    write_race_results(spark, layers)
    drivers, teams = both_standings(spark, layers)
    won = F.count_if(F.col("position") == 1)
    tables = [("gold_race_results", read_race_results(spark, layers), F.sum("points"), won),
              ("gold_driver_standings", drivers, F.sum("total_points"), F.sum("wins")),
              ("gold_constructor_standings", teams, F.sum("total_points"), F.sum("wins"))]
    parts = [df.groupBy("race_year").agg(F.count(F.lit(1)).alias("row_count"), points.alias("points"), wins.alias("wins"))
             .select(F.lit(name).alias("table_name"), "race_year", "row_count", "points", "wins")
             for name, df, points, wins in tables]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def full_refresh(spark: SparkSession, bronze_root: str, layers: Layers, source: str = "",
                 circuits_delivery: str = GOLD_CIRCUITS_DELIVERY) -> DataFrame:
    """Raw files to gold tables in one run.

    Ingests the eight sources from ``bronze_root/<name>/`` (circuits: one dated
    delivery) as concurrent jobs, then builds race results and both standings.
    Every write replaces its target, so a run interrupted at any point and
    started again leaves the same tables. Returns one row per written table with
    its row count.
    """
    ensure_database(spark, layers.database, f"{layers.root}/gold")
    def load(name: str) -> tuple[str, DataFrame]:
        if name == "circuits":
            df = ingest_circuits(spark, f"{bronze_root}/circuits", layers.silver(name), source,
                                 circuits_delivery, table=layers.table("silver_circuits"))
        else:
            df = ingest(spark, SPECS[name], f"{bronze_root}/{name}", layers.silver(name), source)
        return f"silver_{name}", df

    counts: list[tuple[str, DataFrame]] = run_concurrently(load, SILVER_TABLES)
    counts.append(("gold_race_results", write_race_results(spark, layers)))
    drivers, teams = both_standings(spark, layers)
    counts.append(("gold_driver_standings", drivers))
    counts.append(("gold_constructor_standings", teams))
    return row_counts(spark, counts)


def row_counts(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table with its row count, computed by Spark from the stored data."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("table_name"), "row_count") for name, df in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------------------
# Jobs over a folder of captured raw tables (``<tables_dir>/<name>.parquet``).
# Each builds its layers in a fresh folder below the shared folder.
# ---------------------------------------------------------------------------

def _gold_layers(spark: SparkSession, tables_dir: str, label: str) -> Layers:
    layers = Layers.fresh(spark, label)
    silver_from_tables(spark, tables_dir, layers, GOLD_INPUTS)
    write_race_results(spark, layers)
    return layers


def gold_rebuild_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the silver tables, then rebuild all gold tables from them alone."""
    layers = Layers.fresh(spark, "gold-rebuild")
    silver_from_tables(spark, tables_dir, layers, GOLD_INPUTS)
    return rebuild_gold(spark, layers)


def _season_results(spark: SparkSession, tables_dir: str, year: int) -> DataFrame:
    """Gold race results of one season, without storing any layer: a season's results and
    ranks depend on its own races only."""
    silver = {name: to_silver(SPECS[name], read_table(spark, tables_dir, name)) for name in GOLD_INPUTS}
    silver["circuits"] = silver["circuits"].where(F.col("file_date") == GOLD_CIRCUITS_DELIVERY)
    silver["races"] = silver["races"].where(F.col("race_year") == year)
    return gold.build_race_results(*(silver[name] for name in GOLD_INPUTS))


def race_results_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold race results: silver tables written, joined, stored as a catalog table."""
    layers = Layers.fresh(spark, "race-results")
    silver_from_tables(spark, tables_dir, layers, GOLD_INPUTS)
    return write_race_results(spark, layers)


def driver_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold driver standings for all seasons, stored as a catalog table."""
    return write_standings(spark, _gold_layers(spark, tables_dir, "driver-standings"), "driver")


def constructor_standings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold constructor standings for all seasons, stored as a catalog table."""
    return write_standings(spark, _gold_layers(spark, tables_dir, "constructor-standings"),
                           "constructor")


def race_report_job(spark: SparkSession, tables_dir: str, year: int = 2020,
                    race_name: str | None = None) -> DataFrame:
    """One race's gold results, highest points first.

    Without ``race_name`` the season's first race (by date, then id) is reported,
    looked up from the races table.
    """
    if race_name is None:
        race_name = first_race_name(read_table(spark, tables_dir, "races"), year)
    return gold.race_report(_season_results(spark, tables_dir, year), year, race_name or "")


def first_race_name(races: DataFrame, year: int) -> str | None:
    """Name of a season's first race by (date, raceId); one row reaches the driver."""
    first = (races.where(F.col("year") == year)
             .orderBy(F.col("date").asc_nulls_last(), F.col("raceId")).select("name").limit(1)
             .collect())
    return first[0]["name"] if first else None


def driver_standings_season_job(spark: SparkSession, tables_dir: str, year: int = 2020) -> DataFrame:
    """One season of the driver standings, ranked as in the table of all seasons."""
    return gold.driver_standings(_season_results(spark, tables_dir, year))


def constructor_standings_season_job(spark: SparkSession, tables_dir: str,
                                     year: int = 2020) -> DataFrame:
    """One season of the constructor standings."""
    return gold.constructor_standings(_season_results(spark, tables_dir, year))


def season_champions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every season's rank-1 drivers and teams, ties kept."""
    layers = _gold_layers(spark, tables_dir, "champions")
    return gold.season_champions(*both_standings(spark, layers))


def standings_reconciliation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per season agreement of race results and both standings on points and wins."""
    layers = _gold_layers(spark, tables_dir, "reconcile")
    return gold.standings_reconciliation(spark.table(layers.table("race_results")),
                                         *both_standings(spark, layers))


def races_with_circuits_job(spark: SparkSession, tables_dir: str,
                            circuits_delivery: str = GOLD_CIRCUITS_DELIVERY) -> DataFrame:
    """Races with their circuit from one circuits delivery."""
    races = to_silver(SPECS["races"], read_table(spark, tables_dir, "races"))
    circuits = to_silver(SPECS["circuits"], read_table(spark, tables_dir, "circuits")
                         .where(F.col("file_date") == circuits_delivery), file_date=circuits_delivery)
    return gold.races_with_circuits(races, circuits)
