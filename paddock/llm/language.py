"""Language identification: multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a word gap, and n-grams of
one to three characters (gaps included) are hashed into a fixed number of buckets.
Training counts buckets per language inside the tasks and sums the counts in Spark;
only the finished matrix, languages times buckets, is sent to the workers.

The probabilities only compare the learned languages with each other. Whether a text is
in any of them shows in its likelihood per n-gram, held against that of labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.texts import map_texts, mix, pieces
from paddock.sources.readers import read_table

BUCKETS = 1 << 16
ORDERS = (1, 2, 3)
MAX_LANGUAGES = 1000
UNKNOWN = "und"
#: Posterior probability below which a text counts as in no known language.
MIN_SCORE = 0.5
#: Deviations below its language's usual likelihood from which a text counts as in another one.
#: Labelled texts that mix languages or hold notices lie up to 12 below, texts in other languages over 20.
MAX_DEVIATIONS = 15.0
#: N-grams of a text whose chance doubles the spread of likelihoods between long texts.
SHORT = 300
#: Bytes of text whose n-grams are looked up at once: these take some sixty times as much memory.
TEXT_BYTES = 256 << 10
_GAP = ord(" ")


def letters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all lower-cased texts with a gap before, between and after
    them and for every non-letter, and where each text's part begins."""
    lowered = [(t or "").lower() for t in texts]
    starts = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    codes = np.frombuffer(" ".join(["", *lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32).copy()
    kinds = np.flatnonzero(np.bincount(codes))
    other = np.zeros(int(kinds[-1]) + 1, bool)
    other[[k for k in kinds if not chr(k).isalpha()]] = True
    codes[other[codes]] = _GAP
    return codes, starts


def bucket_rows(codes: np.ndarray, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, the n-grams' start positions and buckets. N-grams of
    gaps alone, or with a gap inside, are left out."""
    wide = codes.astype(np.uint64)
    gap = codes == _GAP
    for n in ORDERS:
        size = len(codes) - n + 1
        if size <= 0:
            continue
        grams, keep = wide[:size].copy(), ~gap[:size]
        for k in range(1, n):
            grams = (grams << np.uint64(21)) | wide[k:size + k]
            keep = keep | ~gap[k:size + k]
        for k in range(1, n - 1):
            keep &= ~gap[k:size + k]
        at = np.flatnonzero(keep)
        yield at, (mix(grams[at] + np.uint64(n)) % np.uint64(buckets)).astype(np.int64)


def train(docs: DataFrame, text_column: str = "text", language_column: str = "lang",
          buckets: int = BUCKETS) -> tuple[list[str], np.ndarray]:
    """Languages and their log-probability matrix (languages x buckets, smoothed by one).

    Learns from all rows with a text and a language. Raises ValueError for more than
    ``MAX_LANGUAGES`` languages, as the matrix has to fit every worker.
    """
    counted = T.StructType([T.StructField("language", T.StringType()), T.StructField("bucket", T.IntegerType()),
                            T.StructField("n", T.LongType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for low, high in pieces(batch.column(0), TEXT_BYTES):
                codes, starts = letters(batch.column(0).slice(low, high - low).to_pylist())
                names = np.array(batch.column(1).slice(low, high - low).to_pylist(), object)
                for at, bucket in bucket_rows(codes, buckets):
                    owner = names[np.minimum(np.searchsorted(starts, at, side="right") - 1, len(names) - 1)]
                    for name in set(names):
                        found = np.bincount(bucket[owner == name], minlength=buckets)
                        totals[name] = totals.get(name, 0) + found
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([name] * len(at), pa.string()), pa.array(at, pa.int32()), pa.array(total[at], pa.int64())],
                names=["language", "bucket", "n"])

    rows = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()) \
        .select(text_column, language_column)
    packed = (rows.mapInArrow(count, counted).groupBy("language", "bucket").agg(F.sum("n").alias("n"))
              .groupBy("language").agg(F.collect_list("bucket").alias("buckets"), F.collect_list("n").alias("counts"))
              .orderBy("language").limit(MAX_LANGUAGES + 1).toArrow())
    languages = packed.column("language").to_pylist()
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages in {language_column}")
    counts = np.ones((len(languages), buckets))
    for i in range(len(languages)):
        counts[i, packed.column("buckets")[i].values.to_numpy()] += packed.column("counts")[i].values.to_numpy()
    return languages, np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)


def likelihoods(texts: pa.Array, matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Log-likelihood of each text in each language (languages x texts) and its number of n-grams."""
    sums, seen = np.zeros((len(matrix), len(texts))), np.zeros(len(texts), np.int64)
    for low, high in pieces(texts, TEXT_BYTES):
        codes, starts = letters(texts.slice(low, high - low).to_pylist())
        for at, bucket in bucket_rows(codes, matrix.shape[1]):
            owner = np.minimum(np.searchsorted(starts, at, side="right") - 1, high - low - 1)
            seen[low:high] += np.bincount(owner, minlength=high - low)
            for i, row in enumerate(matrix):
                sums[i, low:high] += np.bincount(owner, row[bucket], high - low)
    return sums, seen


def usual_likelihoods(docs: DataFrame, languages: list[str], matrix: np.ndarray, text_column: str = "text",
                      language_column: str = "lang") -> np.ndarray:
    """Mean and spread of the likelihood per n-gram in each language's labelled texts (languages x 2)."""
    shared = docs.sparkSession.sparkContext.broadcast(matrix)
    places = {name: i for i, name in enumerate(languages)}

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column(0)):
                sums, seen = likelihoods(batch.column(0).slice(low, high - low), shared.value)
                own = np.array([places.get(name, -1) for name in batch.column(1).slice(low, high - low).to_pylist()])
                rows = np.flatnonzero((seen > 0) & (own >= 0))
                each, weight = sums[own[rows], rows] / seen[rows], seen[rows] / (seen[rows] + SHORT)
                yield pa.RecordBatch.from_arrays([pa.array(own[rows], pa.int32()), pa.array(each), pa.array(weight)],
                                                 names=["language", "each", "weight"])

    rows = docs.where(F.col(text_column).isNotNull() & F.col(language_column).isNotNull()) \
        .select(text_column, language_column).mapInArrow(measure, "language int, each double, weight double")
    weighted = F.col("weight") * F.col("each")
    found = rows.groupBy("language").agg(F.count("*").alias("n"), F.sum("weight").alias("w"), F.sum(weighted).alias("x"),
                                         F.sum(weighted * F.col("each")).alias("xx")).collect()
    usual = np.zeros((len(languages), 2))
    for row in found:
        mean = row["x"] / row["w"]
        usual[row["language"]] = mean, max(row["xx"] - row["w"] * mean ** 2, 0) ** 0.5 / row["n"] ** 0.5
    return usual


def predict(texts: pa.Array, languages: list[str], matrix: np.ndarray,
            usual: np.ndarray | None = None) -> tuple[list[str], np.ndarray]:
    """The likeliest language of each text and its posterior probability with equal priors.

    With the ``usual`` likelihoods, a text far below those of its language is in no known one.
    """
    size = len(texts)
    sums, seen = likelihoods(texts, matrix)
    if not languages:
        return [UNKNOWN] * size, np.zeros(size)
    score = 1 / np.exp(sums - sums.max(axis=0)).sum(axis=0)
    best, told = sums.argmax(axis=0), seen > 0
    if usual is not None:
        each, grams = sums.max(axis=0) / np.maximum(seen, 1), np.maximum(seen, 1)
        told &= each >= usual[best, 0] - MAX_DEVIATIONS * usual[best, 1] * np.sqrt(1 + SHORT / grams) - 1e-6
    names = [languages[i] if known else UNKNOWN for i, known in zip(best, told, strict=True)]
    return names, np.where(told, score, 0.0)


def identify(docs: DataFrame, languages: list[str], matrix: np.ndarray,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``lang_pred`` and ``score`` for every row.

    A null text, a text without letters, or a model without languages gives ``und``
    and 0. Of equally likely languages the first by name is taken.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matrix)
    fields = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]
    return map_texts(docs, fields, lambda: lambda texts: predict(texts, languages, shared.value),
                     id_column, text_column)


def keep_identified(docs: DataFrame, languages: list[str], matrix: np.ndarray,
                    min_score: float = MIN_SCORE, text_column: str = "text",
                    usual: np.ndarray | None = None) -> DataFrame:
    """The rows whose language is told with at least ``min_score``, all columns kept.

    Texts in other languages are only told apart with the ``usual_likelihoods``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(matrix)
    at = docs.columns.index(text_column)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column(at)):
                part = batch.slice(low, high - low)
                names, score = predict(part.column(at), languages, shared.value, usual)
                yield part.filter(pa.array((np.array(names) != UNKNOWN) & (score >= min_score)))

    return docs.mapInArrow(keep, docs.schema)


def held_out(folds: int, fold: int, id_column: str = "doc_id"):
    """Whether the id's CRC-32 falls into the fold kept from training."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds == fold


def language_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    docs = read_table(spark, tables_dir, "documents")
    languages, matrix = train(docs.where(~held_out(4, 2)))
    found = identify(docs, languages, matrix)
    return found.select("doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score")
