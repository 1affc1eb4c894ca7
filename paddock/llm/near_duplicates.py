"""Near-duplicate classes by DartMinHash.

Darts are thrown at the plane of (element weight, rank): every unit cell receives a
number of darts that depends only on the element and the cell, and a dart counts if
it lands inside the element's weight. Each dart belongs to one of the signature's
coordinates, where the dart of the lowest rank is kept. Only ranks up to a limit that
suits the text's total weight are thrown at, so a signature costs time in proportion
to the text plus its own length, and equals another one's coordinate with the
probability of their weighted Jaccard similarity.

Texts that agree on a whole band of coordinates are compared on their sets of
five-word shingles; links at the similarity threshold join texts into classes.

A bucket of such texts is first compared with its first and last text, which settles
groups of copies. Where that leaves several classes in a bucket, its texts are looked at
more closely: what most of them have is left out, and the rest is signed again. So pages
that have only their template in common don't meet any more.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.texts import map_texts, mix, runs, span_hasher, store, text_bytes
from paddock.operators.graph import connected_components
from paddock.session import new_run_dir
from paddock.sources.readers import read_table

SHINGLE, SIMILARITY = 5, 0.8
BANDS, ROWS = 20, 4
COORDINATES = BANDS * ROWS
#: Texts whose numbers fit beside a shingle's hash into 64 bits.
OWNERS = 1 << 14
#: Pairs of whole texts that a worker holds at once.
PAIRS_AT_ONCE = 500
#: Text that is signed at once.
SIGNED_BYTES = 1 << 20
#: Shingles and darts of texts in a crowd that are signed at once.
SIGNED_ELEMENTS = 1 << 19
#: Buckets of a text in a crowd, each from one coordinate of its own shingles.
OWN_BUCKETS = 40
#: Darts in a unit cell follow a Poisson distribution of mean one.
_POISSON = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])
#: ASCII letters in lower case, 0 between words, all other bytes as they are.
_FOLD = np.array([b | 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct five-word shingles of each text: owner, 50-bit hash and count.

    A text of fewer words is one shingle of all of them; one without words has none.
    """
    if len(texts) > OWNERS:
        parts = [shingles(texts.slice(low, OWNERS)) for low in range(0, len(texts), OWNERS)]
        owner, elements, counts = (np.concatenate(c) for c in zip(*parts, strict=True))
        return owner + np.repeat(np.arange(len(parts)) * OWNERS, [len(part[0]) for part in parts]), elements, counts
    data, starts = text_bytes(texts)
    folded = _FOLD[data]
    begin, end = runs(folded > 0)
    words = span_hasher(folded)(begin, end)
    owner = np.searchsorted(starts, begin, side="right") - 1
    per_text = np.bincount(owner, minlength=len(texts))
    chained = words.copy()
    for k in range(1, SHINGLE):
        # A text's end stops the chain, so its last shingles are shorter; all but those of short texts go.
        same = np.zeros(len(words), bool)
        same[:len(words) - k] = owner[k:] == owner[:len(words) - k]
        chained[same] = mix(chained[same] * np.uint64(31) + words[k:][same[:len(words) - k]])
    first = np.cumsum(per_text) - per_text
    place = np.arange(len(words)) - first[owner]
    keep = (place + SHINGLE <= per_text[owner]) | (place == 0)
    keys = np.sort(owner[keep].astype(np.uint64) << np.uint64(50) | chained[keep] >> np.uint64(14))
    at = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1]))) if len(keys) else np.zeros(0, int)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> np.uint64(50)).astype(np.int64), keys & np.uint64((1 << 50) - 1), counts


def dart_signatures(owner: np.ndarray, elements: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Signatures (``size`` x COORDINATES) of weighted sets given as rows sorted by owner.

    An owner without elements gets zeros.
    """
    signatures = np.zeros((size, COORDINATES), np.uint64)
    total = np.bincount(owner, weights, size)
    todo, darts = np.flatnonzero(total), COORDINATES * (math.log(COORDINATES) + 2)
    while len(todo):
        limit = np.zeros(size)
        limit[todo] = darts / total[todo]
        rows = np.flatnonzero(limit[owner])
        # Unit cells: rank cells up to the limit for every started unit of weight.
        high = np.ceil(limit[owner[rows]]).astype(np.int64)
        cells = high * np.ceil(weights[rows]).astype(np.int64)
        row = np.repeat(rows, cells)
        cell = np.arange(len(row)) - np.repeat(np.cumsum(cells) - cells, cells)
        high = np.repeat(high, cells)
        rank, weight = cell % high, cell // high
        seed = mix(elements[row] ^ mix((weight << 32 | rank).astype(np.uint64) + np.uint64(1)))
        thrown = np.searchsorted(_POISSON, (seed >> np.uint64(11)) / float(1 << 53))
        which = np.repeat(np.arange(len(row)), thrown)
        number = np.arange(len(which)) - np.repeat(np.cumsum(thrown) - thrown, thrown)
        dart = mix(seed[which] + (number + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        row, ranks = row[which], rank[which].astype(np.uint64) << np.uint64(32) | dart >> np.uint64(32)
        inside = ranks / float(1 << 32) < limit[owner[row]]
        inside &= weight[which] + (mix(dart) >> np.uint64(11)) / float(1 << 53) < weights[row]
        place = owner[row] * COORDINATES + (dart & np.uint64(0xFFFFFFFF)).astype(np.int64) % COORDINATES
        place, ranks = place[inside], ranks[inside]
        order = np.lexsort((ranks, place)) if len(place) else np.zeros(0, int)
        place, ranks = place[order], ranks[order]
        lowest = np.concatenate(([True], place[1:] != place[:-1])) if len(place) else np.zeros(0, bool)
        signatures.ravel()[place[lowest]] = ranks[lowest] + np.uint64(1)
        todo = todo[(signatures[todo] == 0).any(axis=1)]  # a coordinate without a dart: raise the limit
        darts *= 2
    return signatures


def _signature_rows(docs: DataFrame, weigh_repeats: bool) -> DataFrame:
    """Per id: a key shared by equal shingle sets, and one value per band."""
    fields = [T.StructField("same", T.LongType()), T.StructField("bands", T.ArrayType(T.LongType()))]

    def build():
        def compute(texts: pa.Array) -> list:
            owner, elements, counts = shingles(texts)
            weights = counts.astype(float) if weigh_repeats else np.ones(len(owner))
            signatures = dart_signatures(owner, elements, weights, len(texts))
            same = np.zeros(len(texts), np.uint64)
            np.add.at(same, owner, mix(elements + (counts.astype(np.uint64) if weigh_repeats else np.uint64(1))))
            bands = np.zeros((len(texts), BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands * np.uint64(31) + signatures[:, k::ROWS])
            offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
            return [same.view(np.int64), pa.ListArray.from_arrays(offsets, bands.ravel().view(np.int64))]

        return compute

    return map_texts(docs, fields, build, "id", "text", SIGNED_BYTES)


def _similarity(weigh_repeats: bool):
    """Jaccard similarity of two texts' shingles."""

    @F.pandas_udf(T.DoubleType())
    def compare(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(a: str, b: str) -> float:
            owner, elements, counts = shingles(pa.array([a, b]))
            amounts = counts if weigh_repeats else np.ones(len(counts), int)
            split = np.searchsorted(owner, 1)
            _, x, y = np.intersect1d(elements[:split], elements[split:], assume_unique=True, return_indices=True)
            shared = np.minimum(amounts[:split][x], amounts[split:][y]).sum()
            return shared / max(amounts.sum() - shared, 1)

        return pd.Series([one(a, b) for a, b in zip(left, right, strict=True)], dtype=float)

    return compare


def _single_shingles(texts: pa.Array, weigh_repeats: bool) -> tuple[np.ndarray, np.ndarray]:
    """Owner and hash of each shingle; with ``weigh_repeats`` every repetition has a hash of its own."""
    owner, elements, counts = shingles(texts)
    if weigh_repeats:
        number = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        owner, elements = np.repeat(owner, counts), mix(np.repeat(elements, counts) + (number.astype(np.uint64) << np.uint64(50)))
    return owner, elements


def _elements(texts: DataFrame, weigh_repeats: bool) -> DataFrame:
    """The shingles of each text (``id``, ``text``) as an array without repeats."""

    def compute(batch: pa.Array) -> list:
        owner, elements = _single_shingles(batch, weigh_repeats)
        ends = np.concatenate(([0], np.cumsum(np.bincount(owner, minlength=len(batch)))))
        return [pa.ListArray.from_arrays(ends.astype(np.int32), elements.view(np.int64))]

    return map_texts(texts, [T.StructField("elements", T.ArrayType(T.LongType()))], lambda: compute, "id", "text", SIGNED_BYTES)


def _own_buckets(texts: DataFrame) -> DataFrame:
    """Buckets of one coordinate each, from a signature of the ``own`` shingles of every text."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            work = np.cumsum(batch.column(1).value_lengths().to_numpy() + COORDINATES * 8)
            ends = [*np.flatnonzero(np.diff(work // SIGNED_ELEMENTS)) + 1, len(work)]
            for low, high in zip([0, *ends[:-1]], ends, strict=True):
                ids, own = (column.slice(low, high - low) for column in batch.columns)
                owner = np.repeat(np.arange(len(own)), own.value_lengths().to_numpy())
                found = dart_signatures(owner, own.flatten().to_numpy().view(np.uint64), np.ones(len(owner)), len(own))[:, :OWN_BUCKETS]
                rows, bands = np.nonzero(found)
                yield pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), pa.array(bands.astype(np.int32)),
                                                  pa.array(found[rows, bands].view(np.int64))], names=["id", "band", "value"])

    return texts.select("id", "own").mapInArrow(sign, T.StructType([
        texts.schema["id"], T.StructField("band", T.IntegerType()), T.StructField("value", T.LongType())]))


def _shared_buckets(banded: DataFrame) -> DataFrame:
    """The rows of buckets with several texts, with the bucket's first and last text and its size."""
    buckets = banded.groupBy("band", "value").agg(
        F.min("id").alias("low"), F.max("id").alias("high"), F.count("*").alias("n")).where(F.col("low") < F.col("high"))
    return banded.join(buckets, ["band", "value"])


def _closer_look(texts: DataFrame, unsettled: DataFrame, weigh_repeats: bool, folder: str) -> tuple[DataFrame, DataFrame]:
    """New buckets for the texts of ``unsettled`` ones, and pairs (``id``, ``other``) worth a comparison.

    A text is seen beside the others of its most crowded bucket. Shingles that most of them have say
    nothing about who is close to whom, so buckets are made from the others. Two texts that are similar without
    sharing any of these are both close to what is common, and so to the text that strays least from it.
    """
    homes = unsettled.groupBy("id").agg(F.max(F.struct("n", "band", "value")).alias("home"))
    rows = store(_elements(texts.join(homes, "id").select("id", "text"), weigh_repeats).join(homes, "id"), f"{folder}/elements")
    sizes = rows.groupBy("home").agg(F.count("*").alias("texts"))
    common = (rows.select("home", F.explode("elements").alias("element")).groupBy("home", "element").agg(F.count("*").alias("have"))
              .join(sizes, "home").where("2 * have > texts").groupBy("home").agg(F.collect_list("element").alias("common")))
    own = F.array_except("elements", F.coalesce("common", F.array().cast("array<long>")))
    seen = store(rows.join(common, "home", "left").select("id", "home", own.alias("own"), (
        2 * F.size(own) + F.coalesce(F.size("common"), F.lit(0)) - F.size("elements")).alias("strays")), f"{folder}/own")
    middle = seen.groupBy("home").agg(F.min(F.struct("strays", "id"))["id"].alias("other"))
    placed = store(_shared_buckets(_own_buckets(seen)), f"{folder}/buckets")
    return placed, seen.join(middle, "home").select("id", "other").unionByName(_with_ends(placed))


def _with_ends(placed: DataFrame) -> DataFrame:
    return placed.select("id", F.explode(F.array("low", "high")).alias("other"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY, weigh_repeats: bool = False,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``class_id`` and ``n_links`` for every row; the class is the least id among the texts linked with it.

    Two texts are linked if their five-word shingles have at least the given Jaccard
    similarity; ``weigh_repeats`` counts repeated shingles as often as they occur.
    Equal shingle sets form one class without comparison. Texts without any word, null
    ones included, share one class. Within a band's bucket every text is compared with the
    bucket's first and last text, so a large group of copies costs one or two comparisons
    a text and band. Buckets that then still hold several classes are looked at more closely until
    that finds no further link. ``n_links`` counts the texts with other shingles to which the row's text was found similar.
    """
    folder = new_run_dir(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    signed = store(_signature_rows(texts, weigh_repeats), f"{folder}/signatures")
    distinct = signed.groupBy("same").agg(F.min("id").alias("id"), F.first("bands").alias("bands"))
    banded = distinct.where(F.col("same") != 0).select("id", F.posexplode("bands").alias("band", "value"))
    placed = store(_shared_buckets(banded), f"{folder}/buckets")

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        ordered = pairs.where(F.col("id") != F.col("other")).select(
            F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        return store(ordered.join(left, "a").join(right, "b")
                     .where(_similarity(weigh_repeats)("text_a", "text_b") >= similarity).select("a", "b"),
                     f"{folder}/{name}", batch_rows=PAIRS_AT_ONCE)

    def components(links: DataFrame) -> DataFrame:
        members = links.select(F.explode(F.array("a", "b")).alias("node"), F.struct("a", "b").alias("group"))
        return store(connected_components(members).select(F.col("node").alias("id"), "component"), f"{folder}/classes-{look}")

    look, links = 0, linked(_with_ends(placed), "links")
    classes = components(links)
    while True:
        # Up to three texts have all been compared with each other.
        crowded = placed.where("n > 3").join(classes, "id", "left").withColumn("component", F.coalesce("component", "id"))
        mixed = crowded.groupBy("band", "value").agg(F.min("component").alias("first"), F.max("component").alias("last")) \
            .where(F.col("first") < F.col("last")).select("band", "value")
        unsettled = store(crowded.join(mixed, ["band", "value"]).select("id", "band", "value", "n"), f"{folder}/unsettled-{look}")
        if unsettled.isEmpty():
            break
        look += 1
        placed, pairs = _closer_look(texts, unsettled, weigh_repeats, f"{folder}/look-{look}")
        own, other = (classes.select(F.col("id").alias(c), F.col("component").alias(f"class_{c}")) for c in ("id", "other"))
        apart = pairs.distinct().join(own, "id", "left").join(other, "other", "left").where(
            F.coalesce("class_id", "id") != F.coalesce("class_other", "other"))
        more = linked(apart.select("id", "other"), f"links-{look}")
        if more.isEmpty():
            break
        links = links.union(more)
        classes = components(links)
    counts = links.select(F.explode(F.array("a", "b")).alias("least")).groupBy("least").agg(F.count("*").alias("n_links"))
    named = signed.select("id", "same").join(distinct.select("same", F.col("id").alias("least")), "same")
    return named.join(classes.withColumnRenamed("id", "least"), "least", "left").join(counts, "least", "left").select(
        F.col("id").alias(id_column), F.coalesce("component", "least").alias("class_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))


def keep_one_per_class(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The rows with the least id of each near-duplicate class, all columns kept."""
    classes = near_duplicate_classes(docs, id_column=id_column, text_column=text_column)
    others = classes.where(F.col(id_column) != F.col("class_id")).select(F.col(id_column).alias("_other"))
    return docs.join(others, docs[id_column] == others["_other"], "left_anti")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))
