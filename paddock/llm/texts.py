"""Texts inside Arrow batches: per-task functions over them, byte arrays and span hashes.

Everything here works on one piece of a batch at a time (a few megabytes of
text), so memory follows the piece and the longest single text, never the table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PIECE_BYTES = 2 << 20
#: What a Python worker receives at once while a table is stored.
BATCH_BYTES = 2 * PIECE_BYTES


def pieces(texts: pa.Array, piece_bytes: int = PIECE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``piece_bytes`` of text each; a longer text stands alone."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    low, done = 0, 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(ends, done + piece_bytes, side="right")))
        yield low, high
        low, done = high, ends[high - 1]


def map_texts(docs: DataFrame, fields: list[T.StructField],
              build: Callable[[], Callable[[pa.Array], list]],
              id_column: str = "doc_id", text_column: str = "text", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """The id column and ``fields`` computed from each text.

    ``build`` runs once per task and returns a function that takes the texts of a
    piece and returns one sequence per field.
    """
    schema = T.StructType([docs.schema[id_column], *fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = build()
        for batch in batches:
            for low, high in pieces(batch.column(1), piece_bytes):
                columns = compute(batch.column(1).slice(low, high - low))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).cast(arrow.field(0).type),
                     *(pa.array(c, f.type) for c, f in zip(columns, list(arrow)[1:], strict=True))],
                    schema=arrow)

    return docs.select(id_column, text_column).mapInArrow(run, schema)


def store(table: DataFrame, path: str, batch_rows: int | None = None) -> DataFrame:
    """Write a table between two steps of a job and read it back.

    The shuffle files of the step are removed with its end, not at some later garbage
    collection: nothing needs them once the table stands in the shared folder.
    Python workers receive BATCH_BYTES at once, so that neither they nor the executor, which keeps a
    batch outside its heap, hold ten thousand long texts. ``batch_rows`` also limits the rows.
    """
    conf = table.sparkSession.conf
    wanted = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
              "spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
    if batch_rows:
        wanted["spark.sql.execution.arrow.maxRecordsPerBatch"] = str(batch_rows)
    before = {name: conf.get(name) for name in wanted}
    try:
        for name, value in wanted.items():
            conf.set(name, value)
        table.write.option("compression", "zstd").parquet(path)
    finally:
        for name, value in before.items():
            conf.set(name, value)
    return table.sparkSession.read.parquet(path)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, a newline after each, and the start of each
    text plus the end of the last. A null text is empty."""
    values = pc.fill_null(texts, "").cast(pa.large_binary()).to_pylist()
    starts = np.zeros(len(values) + 1, np.int64)
    np.cumsum(np.fromiter((len(v) + 1 for v in values), np.int64, len(values)), out=starts[1:])
    return np.frombuffer(b"\n".join([*values, b""]), np.uint8), starts


def runs(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.concatenate(([0], inside.view(np.int8), [0]))))
    return edges[::2], edges[1::2]


_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, np.uint64)


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2**64."""
    both = []
    for base in (_MULTIPLIER, pow(_MULTIPLIER, -1, 2**64)):
        steps = np.full(size, base, np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the SplitMix64 finalizer)."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function giving 64-bit hashes of byte spans of ``data``.

    One prefix sum of a polynomial hash serves every span, so a span costs the
    same whatever its length. Equal bytes hash alike wherever they stand.
    """
    size = len(data)
    power, inverse = _powers(1 << max(21, size.bit_length()))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * power[:size], out=sums[1:])
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])
