"""Driver graphs: head-to-head PageRank and teammate components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paddock.operators.graph import connected_components, pagerank_of_orderings
from paddock.operators.latest import current_results, with_race
from paddock.sources.tables import job


def head_to_head_pagerank(results: DataFrame, races: DataFrame) -> DataFrame:
    """PageRank of drivers over "finished behind" edges (damping 0.85).

    In every race each driver gives one unit of weight to every driver that
    finished ahead of them (smaller positionOrder, the least per race and driver).
    """
    cur = with_race(current_results(results), races).where(F.col("driverId").isNotNull())
    entries = cur.groupBy(F.col("raceId").alias("event"), F.col("driverId").alias("node")).agg(
        F.min("positionOrder").alias("place"))
    ranks = pagerank_of_orderings(entries)
    return ranks.select(F.col("node").alias("driver_id"), "score")


def teammate_components(results: DataFrame) -> DataFrame:
    """Connected groups of drivers linked by sharing a team in a race."""
    rows = results.where(F.col("raceId").isNotNull() & F.col("driverId").isNotNull()
                         & F.col("constructorId").isNotNull())
    memberships = rows.select(F.col("driverId").alias("node"),
                              F.struct("raceId", "constructorId").alias("group"))
    comps = connected_components(memberships)
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("driver_id"), F.col("component").alias("component_id"), "component_size")


head_to_head_pagerank_job = job(head_to_head_pagerank, "results", "races")
teammate_components_job = job(teammate_components, "results")
