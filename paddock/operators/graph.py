"""Iterative graph algorithms as DataFrame programs.

Both algorithms iterate small per-node tables (one row per driver) against a
static membership table, and cut the lineage with a written table or a reliable
``checkpoint()`` below the session's checkpoint folder (every round or every few),
so a lost executor recomputes at most a few rounds and plans stay flat however
many rounds run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.session import new_run_dir


#: Size of one node's id and score in a broadcast table.
SCORE_ROW_BYTES = 24


class _Stash:
    """Per-node tables written to a fresh folder below the shared folder and read
    back: lineage is cut and the optimizer sees their real (small) size.

    A checkpoint keeps the size estimate of the plan it cut, and an inner join
    is estimated as the product of its inputs, so estimates compound over many
    rounds; writing a table resets them."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_run_dir(spark, label)

    def __call__(self, df: DataFrame) -> DataFrame:
        path = f"{self.root}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self.spark.read.parquet(path)


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """Components of the graph linking nodes that share a group.

    Min-label propagation over the node-group bipartite graph: each round a
    group takes the least label of its nodes and a node the least label of its
    groups; pointer jumping (a node adopts its label's label) shortens long
    chains. Each node ends with the least node id of its component. A group is
    aggregated with partial aggregation, so a node in very many groups is
    pre-reduced map-side. Rounds go on until no label changes. Returns ``node, component``
    for every node.
    """
    edges = memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct()
    stash = _Stash(memberships.sparkSession, "components")
    edges = stash(edges)
    labels = stash(edges.select("n").distinct().withColumn("label", F.col("n")))
    changed = 1
    while changed:
        group_min = edges.join(labels, "n").groupBy("g").agg(F.min("label").alias("gl"))
        node_min = edges.join(group_min, "g").groupBy("n").agg(F.min("gl").alias("nl"))
        step = labels.join(node_min, "n", "left").select(
            "n", F.least("label", F.coalesce("nl", "label")).alias("label"))
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.n"), "left") \
            .select(F.col("a.n").alias("n"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        jumped = stash(jumped)
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "n") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
    return labels.select(F.col("n").alias(node), F.col("label").alias("component"))


def pagerank_of_orderings(entries: DataFrame, damping: float = 0.85, tolerance: float = 1e-12,
                          max_rounds: int = 400, rounds_per_job: int = 3,
                          extrapolate_every: int = 4) -> DataFrame:
    """PageRank over "finished behind" edges within events, without listing pairs.

    ``entries`` has ``event, node, place``; in an event every node gives one
    unit of edge weight to each node with a smaller place. A node's inflow from
    one event is the sum of ``score / out_weight`` over the nodes placed behind
    it there: a suffix sum over the event's places, computed with a range
    window. Nodes without out-edges spread their score uniformly, and every node
    gets the uniform teleport share. Returns ``node, score``; scores sum to 1.

    Because teleport and the spreading of dangling scores are both uniform, the
    PageRank vector is the normalised fixed point of the iteration that simply
    drops dangling scores (``y = (1 - d) / n + d * inflow(y)``), so a round
    needs no global sum. ``rounds_per_job`` rounds are chained into one Spark
    job, then checkpointed (cutting lineage) and compared with the previous
    block; iteration stops when the L1 change between two consecutive blocks is
    below ``tolerance``. Every ``extrapolate_every`` blocks the last three block
    results are extrapolated (Aitken's delta-squared, per node) to speed up the
    geometric convergence; the stopping test always compares plain rounds, so
    the accepted vector is a fixed point to within ``tolerance`` either way.
    Raises RuntimeError if ``max_rounds`` rounds don't reach it.

    The entries are partitioned by event and sorted by place once and
    checkpointed with that layout. Each round joins the per-node score table
    (one small row per node) to them: broadcast when the counted nodes fit the
    session's own broadcast threshold, so the entries keep their layout and the
    suffix window needs no shuffle or sort; above that it falls back to a
    shuffle join. Only per-node sums are shuffled, after partial aggregation.
    """
    e = entries.where(F.col("place").isNotNull()).select("event", "node", "place")
    # Out-weight of a node in an event: the number of nodes placed strictly before it.
    ahead = Window.partitionBy("event").orderBy("place").rangeBetween(Window.unboundedPreceding, -1)
    behind = Window.partitionBy("event").orderBy("place").rangeBetween(1, Window.unboundedFollowing)
    e = e.withColumn("ahead", F.count(F.lit(1)).over(ahead)) \
        .withColumn("behind", F.count(F.lit(1)).over(behind))
    nodes = (e.groupBy("node").agg(F.sum("ahead").alias("out_weight"), F.sum("behind").alias("in_weight"))
             .where((F.col("out_weight") > 0) | (F.col("in_weight") > 0))
             .select("node", "out_weight").checkpoint())
    e = (e.join(nodes, "node").select("event", "node", "place", "out_weight")
         .repartition("event").sortWithinPartitions("event", "place").checkpoint())
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("score"))
    stash = _Stash(entries.sparkSession, "pagerank")
    suffix = Window.partitionBy("event").orderBy("place").rangeBetween(1, Window.unboundedFollowing)
    threshold = entries.sparkSession._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    spread = F.broadcast if n * SCORE_ROW_BYTES <= threshold else (lambda df: df)
    base = (1.0 - damping) / n
    y = nodes.select("node", F.lit(1.0 / n).alias("score"), "out_weight").checkpoint()
    history: list[DataFrame] = [y]
    done = 0
    while done < max_rounds:
        block = y
        for _ in range(rounds_per_job):
            # Every node has entries, so one aggregation over them yields every
            # node's new score (nodes never placed ahead of anyone get the base).
            share = block.select("node", F.when(F.col("out_weight") > 0,
                                                F.col("score") / F.col("out_weight"))
                                 .otherwise(0.0).alias("x"))
            block = (e.join(spread(share), "node").withColumn("from_behind", F.sum("x").over(suffix))
                     .groupBy("node").agg(
                         (F.lit(base) + damping * F.sum(F.coalesce("from_behind", F.lit(0.0))))
                         .alias("score"),
                         F.max("out_weight").alias("out_weight")))
        block = block.checkpoint()
        done += rounds_per_job
        delta = block.alias("a").join(y.alias("b"), "node").agg(
            F.sum(F.abs(F.col("a.score") - F.col("b.score")))).first()[0]
        y = block
        if delta < tolerance:
            break
        history = (history + [y])[-3:]
        if extrapolate_every and len(history) == 3 and (done // rounds_per_job) % extrapolate_every == 0:
            y = stash(_aitken(*history))
            history = [y]
    else:
        raise RuntimeError(f"no fixed point within {max_rounds} rounds")
    total = y.agg(F.sum("score")).first()[0]
    return y.select("node", (F.col("score") / F.lit(total)).alias("score"))


def _aitken(y0: DataFrame, y1: DataFrame, y2: DataFrame) -> DataFrame:
    """Per-node Aitken delta-squared extrapolation of three iterates, falling
    back to the latest iterate where the differences give no usable estimate."""
    j = (y2.alias("c").join(y1.alias("b"), "node").join(y0.alias("a"), "node")
         .select("node", F.col("a.score").alias("s0"), F.col("b.score").alias("s1"),
                 F.col("c.score").alias("s2"), F.col("c.out_weight").alias("out_weight")))
    d1 = F.col("s2") - F.col("s1")
    d0 = F.col("s1") - F.col("s0")
    denom = d1 - d0
    guess = F.col("s2") - F.try_divide(d1 * d1, denom)
    usable = (F.abs(denom) > F.lit(1e-300)) & F.coalesce(guess > 0, F.lit(False))
    return j.select("node", F.when(usable, guess).otherwise(F.col("s2")).alias("score"), "out_weight")
