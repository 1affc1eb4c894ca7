"""Sharding by a hierarchical weighted hash tree.

Shards hang below racks and racks below regions. A row descends the tree: at every
level each child draws an exponential number from the row's key and the child's name,
divided by the child's weight, and the smallest draw wins. A draw depends on nothing
but key, name and weight, so a changed weight moves rows only between that child and
its siblings, and rows below other subtrees stay where they are.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paddock.sources.readers import read_table

RACKS, SHARDS_PER_RACK = 2, 4
#: Rows numbered together when slots are given out.
ROWS_PER_BLOCK = 200_000


class Shard(NamedTuple):
    region: str
    rack: str
    number: int
    weight: float = 1.0


def even_tree(shards: int) -> list[Shard]:
    """Shards 0 to ``shards`` - 1 of equal weight, filling regions of two racks of four."""
    return [Shard(f"region-{s // (RACKS * SHARDS_PER_RACK)}", f"rack-{s // SHARDS_PER_RACK}", s)
            for s in range(shards)]


def with_new_region(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, in a region of its own: it draws rows from every
    shard and no other shard gains any."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(f"region-of-{number}", f"rack-of-{number}", number, weight)]


def place(key: Column, tree: list[Shard]) -> Column:
    """The shard number of a key. Shards of weight 0 get no rows; a null key is a key too."""
    paths = [((), s) for s in tree if s.weight > 0]
    if not paths:
        raise ValueError("no shard has a weight")
    chosen = F.lit(0)
    for level in range(3):
        parents = list(dict.fromkeys(path for path, _ in paths))
        paths = [((*path, str(s[level])), s) for path, s in paths]
        weights: dict[tuple, float] = {}
        for path, s in paths:
            weights[path] = weights.get(path, 0) + s.weight
        # What the next level knows a child by: its place, or the shard number at the end.
        known = {path: s.number for path, s in paths} if level == 2 else {p: i for i, p in enumerate(weights)}
        children = F.array(*(F.array(*(
            F.struct(F.lit("/".join(p)).alias("name"), F.lit(float(w)).alias("weight"), F.lit(known[p]).alias("next"))
            for p, w in weights.items() if p[:-1] == parent)) for parent in parents))
        draws = F.transform(F.get(children, chosen), lambda c: F.struct(
            (-F.ln((F.xxhash64(c["name"], key).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52))
             / c["weight"]).alias("draw"), c["next"].alias("next")))
        chosen = F.array_min(draws)["next"]
    return chosen


def assign_shards(docs: DataFrame, tree: list[Shard], grown: list[Shard],
                  id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Shard and slot of every row, and its shard in the ``grown`` tree.

    The id alone decides the shard. Slots number the rows of a shard from 0 without
    gaps: rows are counted in blocks of a shard, and each block continues after the
    ones before it, so no task sees a whole shard. ``size`` is the text's UTF-8 length
    plus 16; a null text has no bytes. Repeated ids share a shard and get slots of
    their own.
    """
    blocks = 1 + docs.select(id_column).count() // (len(tree) * ROWS_PER_BLOCK)
    key = F.col(id_column)
    block = F.pmod(F.xxhash64(F.lit("block"), key), F.lit(blocks))
    earlier = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (docs.select(place(key, tree).alias("shard"), block.alias("block"))
               .groupBy("shard", "block").count()
               .select("shard", "block", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset")))
    text = F.coalesce(F.col(text_column), F.lit(""))
    placed = docs.select(
        key.alias(id_column), (F.octet_length(text) + F.lit(16)).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        place(key, tree).alias("shard"), place(key, grown).alias("grown_shard"), block.alias("block"))
    within = Window.partitionBy("shard", "block").orderBy(id_column, "text_crc32")
    return (placed.withColumn("at", F.row_number().over(within) - 1).join(offsets, ["shard", "block"])
            .select(id_column, "size", "text_crc32", "law", "shard",
                    (F.col("offset") + F.col("at")).alias("slot"), "grown_shard"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place among 40 shards, and its shard once there is one more."""
    tree = even_tree(40)
    return assign_shards(read_table(spark, tables_dir, "documents"), tree, with_new_region(tree))
