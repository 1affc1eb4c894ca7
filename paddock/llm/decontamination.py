"""Benchmark decontamination by spaced-seed hashing, with built-in functions only.

A seed hashes five words of a stretch and ignores the others, so a replaced word in
an ignored place doesn't hide a copied passage. The two masks together hit every
stretch of 12 to 20 words in which at most a fifth of the words was replaced. Shorter items have masks
of their own, as long as the run of words that so many replacements must leave. Seeds of texts and
benchmark items are joined; each hit gives an alignment, which is then compared word
by word.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.sources.readers import read_table

#: Word offsets that each mask reads.
MASKS = ((0, 1, 2, 4, 5), (0, 2, 4, 7, 8))
#: Least and greatest number of words of an item, and the masks it is searched with.
ITEM_MASKS = ((1, 1, ((0,),)), (2, 5, ((0, 1),)), (6, 11, ((0, 1, 2),)), (12, None, MASKS))
#: Items of fewer words stand in many texts by chance, and don't condemn one.
TELLING_WORDS = 6
#: An alignment counts if this share of the words in a stretch of this length is equal.
SIMILARITY, STRETCH = 0.8, 20
#: Benchmark seeds sent to every executor at once; more are searched in turns.
BROADCAST_BYTES = 64 << 20
_SEED_BYTES = 64


def _word_hashes(text: str) -> Column:
    words = F.array_remove(F.split(F.lower(text), "[^\\p{L}\\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _seeds(hashes: str, mask: tuple[int, ...]) -> Column:
    """The masked hash at every position where the whole mask fits."""
    places = F.greatest(F.size(hashes) - mask[-1], F.lit(0))
    return F.transform(F.slice(hashes, 1, places), lambda first, i: F.xxhash64(
        F.lit(mask[-1]), first, *(F.get(hashes, i + offset) for offset in mask[1:])))


def _seed_rows(table: DataFrame, masks: tuple[tuple[int, ...], ...], hashes: str, position: str, *keep: str) -> DataFrame:
    """One row per seed of one or two masks, with its position in the text."""
    first = F.greatest(F.size(hashes) - masks[0][-1], F.lit(0))
    exploded = table.select(*keep, first.alias("_first"),
                            F.posexplode(F.concat(*(_seeds(hashes, m) for m in masks))).alias("_at", "seed"))
    at = F.when(F.col("_at") < F.col("_first"), F.col("_at")).otherwise(F.col("_at") - F.col("_first"))
    return exploded.select(*keep, at.alias(position), "seed")


def find_overlaps(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  item_column: str = "item_id", item_text: str = "text",
                  broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Texts that hold a benchmark passage: id, item, ``start_word`` of the item in the
    text, ``n_equal`` words of the item found there, and ``similarity`` of the best stretch.

    One row per text and item, with the best alignment (the first of equals). Items of
    any length are found, those under five words only unchanged; null texts
    and items match nothing. The benchmark is searched in as many turns as its seeds
    need to stay below ``broadcast_bytes`` each.
    """
    items = benchmark.select(F.col(item_column).alias("item_id"), _word_hashes(item_text).alias("item"))
    hashed = docs.select(F.col(id_column).alias("id"), _word_hashes(text_column).alias("words"))
    kinds = [items.where(F.size("item").between(least, most) if most else F.size("item") >= least) for least, most, _ in ITEM_MASKS]
    found = []
    for kind, (_, most, masks) in zip(kinds, ITEM_MASKS, strict=True):
        words = kind.agg(F.sum(F.size("item"))).first()[0] or 0
        if most and not words:
            continue
        turns = 1 + words * len(masks) * _SEED_BYTES // broadcast_bytes
        seeds = _seed_rows(hashed, masks, "words", "at", "id", "words")
        for turn in range(turns):
            part = kind.where(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn)
            wanted = _seed_rows(part.withColumn("length", F.size("item")), masks, "item", "item_at", "item_id", "length")
            hits = seeds.join(F.broadcast(wanted), "seed").select(
                "id", "item_id", (F.col("at") - F.col("item_at")).alias("start"),
                F.transform(F.sequence(F.lit(0), F.col("length") - 1),
                            lambda i: F.get("words", F.col("at") - F.col("item_at") + i)).alias("aligned"))
            once = hits.groupBy("id", "item_id", "start").agg(F.first("aligned").alias("aligned"))
            found.append(once.join(F.broadcast(part), "item_id"))
    compared = reduce(DataFrame.unionByName, found).select(
        "id", "item_id", "start",
        F.zip_with("aligned", "item", lambda a, b: a.eqNullSafe(b).cast("int")).alias("equal"))
    length = F.least(F.size("equal"), F.lit(STRETCH))
    best = F.array_max(F.transform(
        F.sequence(F.lit(1), F.size("equal") - length + 1),
        lambda i: F.aggregate(F.slice("equal", i, length), F.lit(0), lambda total, e: total + e)))
    scored = compared.select("id", "item_id", F.col("start").cast("long").alias("start_word"),
                             F.aggregate("equal", F.lit(0), lambda total, e: total + e).cast("long").alias("n_equal"),
                             (best / length).alias("similarity")).where(F.col("similarity") >= SIMILARITY)
    top = F.max_by(F.struct("start_word", "n_equal", "similarity"),
                   F.struct("similarity", "n_equal", -F.col("start_word")))
    return scored.groupBy("id", "item_id").agg(top.alias("top")) \
        .select(F.col("id").alias(id_column), F.col("item_id").alias(item_column), "top.*")


def remove_overlapping(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
                       text_column: str = "text") -> DataFrame:
    """The rows whose text holds no passage of a benchmark item of ``TELLING_WORDS`` or more, all columns kept.

    A null text holds none.
    """
    telling = benchmark.where(F.size(_word_hashes("text")) >= TELLING_WORDS)
    found = find_overlaps(docs, telling, id_column, text_column).select(F.col(id_column).alias("_found")).distinct()
    return docs.join(found, docs[id_column].eqNullSafe(found["_found"]), "left_anti")


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold passages of benchmark items."""
    return find_overlaps(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
