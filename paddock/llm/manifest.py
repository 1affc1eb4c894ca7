"""A Merkle tree over a dataset: one digest that vouches for every row.

Rows are hashed into leaves. The leaves of each group (a source, say), in the order of their ids,
form a tree of sixteen-fold nodes, and the roots of all groups form one more such tree.
A row's proof is the digests beside its way up to the root.

Trees are persistent: a changed leaf makes a new version that copies the nodes above it and
shares all others. A worker holds an aligned block of ``BLOCK`` leaves, three levels of nodes, and
versions go on upwards beside the digests that the blocks above hand down. So a group of any size is spread over the
cluster, and no task sees more than a block.
"""

from __future__ import annotations

from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.texts import store
from paddock.session import new_run_dir

BRANCHES, BLOCK_LEVELS = 16, 3
BLOCK = BRANCHES ** BLOCK_LEVELS
#: Columns that vouch for a document, in the order in which they are hashed.
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_PATH = "path array<struct<left: string, right: string>>"


class Node(NamedTuple):
    """A digest and the nodes below it. Never changed, so versions can share it."""

    digest: str
    children: tuple[Node, ...] = ()


def parent(children: tuple[Node, ...]) -> Node:
    return Node(sha256("".join(c.digest for c in children).encode()).hexdigest(), children)


def height(leaves: int) -> int:
    """Levels above the leaves of a tree, or of one of its blocks if it has several."""
    levels = 0
    while levels < BLOCK_LEVELS and BRANCHES ** levels < leaves:
        levels += 1
    return levels


def grow(digests: list[str], levels: int) -> Node:
    """The top of a tree with the given leaves."""
    nodes = [Node(digest) for digest in digests]
    for _ in range(levels):
        nodes = [parent(tuple(nodes[i:i + BRANCHES])) for i in range(0, len(nodes), BRANCHES)]
    return nodes[0]


def steps(place: int, levels: int) -> list[int]:
    """Which child to take at each level on the way down to a leaf."""
    return [place // BRANCHES ** level % BRANCHES for level in reversed(range(levels))]


def with_leaf(top: Node, way: list[int], digest: str) -> Node:
    """The version of a tree with another leaf: copies the nodes on the way, shares the rest."""
    if not way:
        return Node(digest)
    at, below = way[0], top.children
    return parent((*below[:at], with_leaf(below[at], way[1:], digest), *below[at + 1:]))


def beside(top: Node, way: list[int]) -> list[dict[str, str]]:
    """The digests left and right of the way to a leaf, from the leaf upwards."""
    found = []
    for at in way:
        found.append({"left": "".join(c.digest for c in top.children[:at]),
                      "right": "".join(c.digest for c in top.children[at + 1:])})
        top = top.children[at]
    return found[::-1]


def continued(digest: str, path: list[dict[str, str]]) -> str:
    """The root of a version whose block has the given top."""
    for level in path:
        digest = sha256((level["left"] + digest + level["right"]).encode()).hexdigest()
    return digest


def row_digest(columns: list[Column]) -> Column:
    """SHA-256 of some values, each after its length in bytes, so that no two rows read alike."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values))
                  .cast("binary"), 256)


def _numbered(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``place`` of each row in its ``tree``, from 0, and the tree's ``size``.

    Rows are sorted across the cluster; a row's place is its place in its sorted
    partition plus the rows of the tree in earlier partitions.
    """
    stored = store(rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
                   .withColumn("row", F.monotonically_increasing_id()), path).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = stored.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", F.sum("n").over(tree).alias("size"),
        (F.sum("n").over(tree.orderBy("part")) - F.col("n") - F.col("first")).alias("shift"))
    return stored.join(parts, ["tree", "part"]).withColumn("place", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).alias("block")


def _sorted(table: pa.Table) -> tuple[dict[str, list], int]:
    """The columns of a block in order of place, and its levels."""
    columns = table.sort_by("place").to_pydict()
    return columns, height(columns["size"][0])


def _tops(nodes: DataFrame, path: str) -> DataFrame:
    """The top node of every block, as nodes of the tree above the blocks."""

    def top(key: tuple, table: pa.Table) -> pa.Table:
        block, levels = _sorted(table)
        return pa.table({"tree": [key[0].as_py()], "place": [key[1].as_py()], "size": [-(-block["size"][0] // BLOCK)],
                         "digest": [grow(block["digest"], levels).digest]})

    return store(nodes.select("tree", "place", "size", "digest").groupBy("tree", _block())
                 .applyInArrow(top, "tree string, place long, size long, digest string"), path)


def _paths(nodes: DataFrame, path: str) -> DataFrame:
    """``root`` of the tree of each node, and the digests beside the way there (``path``)."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", F.col("digest").alias("root"), F.from_json(F.lit("[]"), _PATH[5:]).alias("path"))

    def descend(table: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = _sorted(table)
        root, rest = above["root"][0].as_py(), above["path"][0].as_py()
        top = grow(block["digest"], levels)
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"tree": block["tree"], "place": block["place"], "root": [root] * len(block["place"]),
                         "path": pa.array([beside(top, steps(p, levels)) + rest for p in block["place"]], kind)})

    above = _paths(_tops(nodes, f"{path}-above"), f"{path}-above")
    return store(nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInArrow(
        descend, f"tree string, place long, root string, {_PATH}"), f"{path}-paths")


def dataset_manifest(docs: DataFrame, present: dict[str, str] | None = None, columns: tuple[str, ...] = COLUMNS,
                     id_column: str = "doc_id", group_column: str = "source") -> DataFrame:
    """One row per row of ``docs``: its ``leaf``, the ``subroot`` of its group, the ``root`` of the dataset,
    its ``proof``, and the root that follows from its ``present`` values (``folded_root``).

    ``present`` names, for some of ``columns``, the column with the value that a copy of the dataset holds now;
    a row is ``verified`` if its present values lead to the root. The proof lists, from the leaf to the
    root, the digests beside the row's way, joined from left to right at each level.

    Rows without a group form the first one. Null ids come first, and equal ids are ordered by
    their rows' digests. Equal rows have leaves of their own.
    """
    folder = new_run_dir(docs.sparkSession, "manifest")
    now = [(present or {}).get(name, name) for name in columns]
    leaves = store(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group_column).cast("string")), F.lit("")).alias("tree"),
        F.col(id_column).alias("id"), row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(c) for c in now]).alias("now")), f"{folder}/leaves")
    leaves = _numbered(leaves, ["id", "digest", "now"], f"{folder}/sorted")
    blocks = _paths(_tops(leaves, f"{folder}/blocks"), f"{folder}/blocks")
    groups = _numbered(blocks.where("place = 0").select(
        F.lit("").alias("tree"), F.col("tree").alias("group"), F.col("root").alias("digest")), ["group"], f"{folder}/groups")
    roots = groups.join(_paths(groups, f"{folder}/roots"), ["tree", "place"]).select(
        F.col("group").alias("tree"), F.col("digest").alias("subroot"), "root", F.col("path").alias("last"))
    above = blocks.drop("root").join(roots, "tree").select("tree", "place", "subroot", "root", F.concat("path", "last").alias("path"))

    def prove(table: pa.Table, above: pa.Table) -> pa.Table:
        block, levels = _sorted(table)
        subroot, root, rest = (above[c][0].as_py() for c in ("subroot", "root", "path"))
        top = grow(block["digest"], levels)
        proofs, folded = [], []
        for place, present_digest in zip(block["place"], block["now"], strict=True):
            way = steps(place, levels)
            proofs.append([level["left"] + level["right"] for level in beside(top, way) + rest])
            folded.append(continued(with_leaf(top, way, present_digest).digest, rest))
        size = len(folded)
        return pa.table({"id": pa.array(block["id"], table["id"].type), "leaf": block["digest"],
                         "subroot": [subroot] * size, "root": [root] * size,
                         "proof": pa.array(proofs, pa.list_(pa.string())), "folded_root": folded})

    kind = docs.schema[id_column].dataType.simpleString()
    return (leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "place")).applyInArrow(
        prove, f"id {kind}, leaf string, subroot string, root string, proof array<string>, folded_root string")
        .withColumnRenamed("id", id_column).withColumn("verified", F.col("folded_root") == F.col("root")))
