"""Language-model scores from a log-frequency Bloom filter.

Word and word-pair counts are rounded down to powers of two. The filter stores a
pair (n-gram, level) for every level up to that of its count, so asking for level
after level until one is missing gives the count back, slightly too high now and
then. A count of one is the first level. The finished filter is broadcast in slices of
bounded size, which workers probe in turns; they turn its answers into smoothed
probabilities.

Exact word counts, which the plain one-word score needs, come from a bounded table of
the most frequent words on every worker and from a join for all other words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.language import held_out
from paddock.llm.texts import PIECE_BYTES, map_texts, mix, pieces, runs, span_hasher, store, text_bytes
from paddock.session import new_run_dir
from paddock.sources.readers import read_table

#: Bound on the part of the filter that a worker holds at a time. The filter grows with the n-grams.
FILTER_BYTES = 64 << 20
#: Text scored at once if the filter has several slices, as each is then loaded anew.
SLICED_PIECE_BYTES = 8 << 20
BITS_PER_ENTRY, PROBES, BLOCKS = 10, 4, 4096
#: Words whose exact counts every worker holds.
FREQUENT_WORDS = 1 << 18
#: Share of the pair's own probability in the mixture with the one-word probability.
PAIR_SHARE = 0.3
#: N-grams counted in memory before a task hands them on.
GRAMS_AT_ONCE = 4_000_000
_END = np.uint64(0x5851F42D4C957F2D)

_FOLD = np.array([b | 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_IN_WORD = np.array([b != 32 and not 9 <= b <= 13 for b in range(256)])


def tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Owner and 64-bit hash of every token: the text's words, then one end token."""
    data, starts = text_bytes(texts)
    begin, end = runs(_IN_WORD[data])
    words = span_hasher(_FOLD[data])(begin, end)
    owner = np.searchsorted(starts, begin, side="right") - 1
    last = np.cumsum(np.bincount(owner, minlength=len(texts)))
    return np.insert(owner, last, np.arange(len(texts))), np.insert(words, last, _END)


def pairs(words: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text's first token follows an end."""
    before = np.concatenate(([_END], words[:-1]))
    before[1:][owner[1:] != owner[:-1]] = _END
    return mix(before * np.uint64(0x2545F4914F6CDD1D) + words)


def count_grams(texts: DataFrame) -> DataFrame:
    """``gram``, ``size`` (1 or 2 words) and ``n`` over all texts of a one-column table."""
    schema = T.StructType([T.StructField("gram", T.LongType()), T.StructField("size", T.ByteType()),
                           T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {1: [], 2: []}

        def hand_on() -> Iterator[pa.RecordBatch]:
            for size, parts in held.items():
                if parts:
                    grams, n = np.unique(np.concatenate(parts), return_counts=True)
                    parts.clear()
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(grams.view(np.int64)), pa.array(np.full(len(n), size, np.int8)), pa.array(n)],
                        names=["gram", "size", "n"])

        for batch in batches:
            for low, high in pieces(batch.column(0)):
                owner, words = tokens(batch.column(0).slice(low, high - low))
                held[1].append(words)
                held[2].append(pairs(words, owner))
                if sum(map(len, held[1])) >= GRAMS_AT_ONCE:
                    yield from hand_on()
        yield from hand_on()

    return texts.mapInArrow(count, schema).groupBy("gram", "size").agg(F.sum("n").alias("n"))


def _bit_places(grams: np.ndarray, level: np.ndarray | int, block_bits: int) -> Iterator[np.ndarray]:
    """The places of (n-gram, level) inside the n-gram's block."""
    state = mix(grams + np.asarray(level, np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    step = mix(state) | np.uint64(1)
    for probe in range(PROBES):
        yield ((state + np.uint64(probe) * step >> np.uint64(32)) * np.uint64(block_bits) >> np.uint64(32)).astype(np.int64)


class FrequencyFilter:
    """Broadcast slices of ``per_slice`` blocks, each block a row of bytes."""

    def __init__(self, slices: list[Broadcast], per_slice: int):
        self.slices, self.per_slice = slices, per_slice

    def counts(self, grams: np.ndarray) -> np.ndarray:
        """The middle of the power of two each n-gram's count lies in; 0 if unseen."""
        level = np.zeros(len(grams), np.int64)
        block = (grams & np.uint64(BLOCKS - 1)).astype(np.int64)
        for number, part in enumerate(self.slices):
            asked, probe = np.flatnonzero(block // self.per_slice == number), 1
            bits = part.value if len(asked) else None
            while len(asked) and probe <= 63:
                there = np.ones(len(asked), bool)
                row = block[asked] - number * self.per_slice
                for place in _bit_places(grams[asked], probe, bits.shape[1] * 8):
                    there &= (bits[row, place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)
                asked = asked[there]
                level[asked] = probe
                probe += 1
            if len(self.slices) > 1 and hasattr(part, "_path"):
                vars(part).pop("_value", None)  # read again from its local file when next asked
        return np.where(level > 1, 1.5 * 2.0 ** (level - 1), level)


def build_filter(grams: DataFrame, filter_bytes: int = FILTER_BYTES) -> FrequencyFilter:
    """The filter over ``gram`` and ``n``, in slices of at most ``filter_bytes`` or one block.
    Each block is filled by one task from a stream of n-grams; the driver only puts the
    finished blocks of a slice side by side."""
    spark = grams.sparkSession
    leveled = grams.select("gram", (F.floor(F.log2(F.col("n") + F.lit(0.5))) + 1).cast("int").alias("level"))
    # The remainder of the unsigned hash, as the workers take it.
    leveled = leveled.withColumn("block", F.col("gram").bitwiseAND(F.lit(BLOCKS - 1)).cast("int"))
    fullest = leveled.groupBy("block").agg(F.sum("level").alias("n")).agg(F.coalesce(F.max("n"), F.lit(0))).first()[0]
    block_bytes = 8 + fullest * BITS_PER_ENTRY // 8
    per_slice = min(max(filter_bytes // block_bytes, 1), BLOCKS)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, bits = np.full(BLOCKS, -1), np.zeros((0, block_bytes), np.uint8)
        for batch in batches:
            block, gram, level = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            gram, new = gram.view(np.uint64), np.unique(block[row[block] < 0])
            if len(new):
                row[new] = len(bits) + np.arange(len(new))
                bits = np.concatenate((bits, np.zeros((len(new), block_bytes), np.uint8)))
            for stored in range(1, int(level.max(initial=0)) + 1):
                deep = level >= stored
                for place in _bit_places(gram[deep], stored, block_bytes * 8):
                    np.bitwise_or.at(bits, (row[block[deep]], place >> 3), (1 << (place & 7)).astype(np.uint8))
        found = np.flatnonzero(row >= 0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(found, pa.int32()), pa.array([bits[k].tobytes() for k in row[found]], pa.binary())],
            names=["block", "bits"])

    filled = store(leveled.select("block", "gram", "level").repartition("block")
                   .mapInArrow(fill, "block int, bits binary"), f"{new_run_dir(spark, 'frequency-filter')}/blocks")
    slices = []
    for first in range(0, BLOCKS, per_slice):
        part = filled.where(F.col("block").between(first, first + per_slice - 1)).toArrow()
        bits = np.zeros((min(per_slice, BLOCKS - first), block_bytes), np.uint8)
        for block, row in zip(part.column("block").to_pylist(), part.column("bits"), strict=True):
            bits[block - first] = np.frombuffer(row.as_buffer(), np.uint8)
        slices.append(spark.sparkContext.broadcast(bits))
    return FrequencyFilter(slices, per_slice)


def score_texts(docs: DataFrame, training: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                filter_bytes: int = FILTER_BYTES, frequent_words: int = FREQUENT_WORDS) -> DataFrame:
    """Scores of every text of ``docs`` under models of the texts of ``training``.

    ``score`` is the log10 probability of the text, each token given the one before.
    ``base_score`` adds up the log10 add-one probabilities of single tokens; ``n_known``
    tokens occur in training, which has ``train_tokens`` tokens. Tokens are words, A-Z
    lower-cased, and an end; a null text is only an end. Without training texts every
    token is unknown. Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "lm-scoring")
    count_grams(training.select(text_column)).write.parquet(f"{folder}/grams")
    grams = spark.read.parquet(f"{folder}/grams")
    model = build_filter(grams, filter_bytes)
    words = grams.where("size = 1").select("gram", "n")
    train_tokens, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    frequent = words.orderBy(F.desc("n"), "gram").limit(frequent_words).toArrow()
    known = frequent.column("gram").to_numpy().view(np.uint64)
    order = np.argsort(known)
    shared = spark.sparkContext.broadcast((known[order], frequent.column("n").to_numpy()[order]))
    total = train_tokens + distinct + 1
    # Chances are taken from rounded counts, so their sum has to be made of these too.
    level = F.floor(F.log2(F.col("n") + F.lit(0.5)))
    rounded_total = (words.agg(F.sum(F.when(F.col("n") == 1, 1.0).otherwise(1.5 * F.pow(F.lit(2.0), level)))).first()[0] or 0) + distinct + 1
    ends = model.counts(np.array([_END]))[0]

    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("n_frequent", T.LongType()),
              T.StructField("frequent_score", T.DoubleType()), T.StructField("score", T.DoubleType()),
              T.StructField("others", T.ArrayType(T.LongType()))]

    def build():
        known, exact = shared.value

        def compute(texts: pa.Array) -> list:
            owner, grams = tokens(texts)
            size = len(texts)
            words, word = np.unique(grams, return_inverse=True)  # each word is looked up once
            at = np.minimum(np.searchsorted(known, words), max(len(known) - 1, 0))
            there = known[at] == words if len(known) else np.zeros(len(words), bool)
            found = there[word]
            single = np.log10((exact[at[word[found]]] + 1) / total)
            one = model.counts(words)[word]
            before = np.concatenate(([0.0], one[:-1]))
            before[np.flatnonzero(np.diff(owner, prepend=-1))] = ends
            two, asked = np.zeros(len(grams)), (one > 0) & (before > 0)  # no pair is more frequent than its words
            two[asked] = np.minimum(model.counts(pairs(grams, owner)[asked]), before[asked])
            share = np.where(before > 0, PAIR_SHARE, 0.0)
            # The least count that a pair can have, over the greatest of its first word: all pairs add up to one at most.
            least, most = np.where(two > 1, two / 1.5, two), np.where(before > 1, before / 0.75 - 1, 1)
            chance = share * least / most + (1 - share) * (one + 1) / rounded_total
            others = np.bincount(owner[~found], minlength=size)
            return [np.bincount(owner, minlength=size), np.bincount(owner[found], minlength=size),
                    np.bincount(owner[found], single, size), np.bincount(owner, np.log10(chance), size),
                    pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(others))).astype(np.int32),
                                             grams[~found].view(np.int64))]

        return compute

    piece_bytes = PIECE_BYTES if len(model.slices) == 1 else SLICED_PIECE_BYTES
    map_texts(docs, fields, build, id_column, text_column, piece_bytes).withColumn("row", F.monotonically_increasing_id()) \
        .write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")
    rare = (scored.select("row", F.explode("others").alias("gram")).groupBy("row", "gram").agg(F.count("*").alias("times"))
            .join(words, "gram").groupBy("row")
            .agg(F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("rare_score")))
    unseen = F.size("others") * F.lit(float(np.log10(total)))
    return scored.join(rare, "row", "left").select(
        F.col(id_column), "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(int(train_tokens)).cast("long").alias("train_tokens"),
        (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) - unseen).alias("base_score"), "score")


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of every document under a model of six sevenths of them."""
    docs = read_table(spark, tables_dir, "documents")
    scored = score_texts(docs, docs.where(~held_out(7, 2)))
    return scored.select("doc_id", held_out(7, 2).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
