"""Removal of long repeated passages by a logarithmic family of suffix arrays.

A suffix is considered only where its first bytes have the smallest hash of their
surroundings. Two texts that share a string of ``LENGTH`` bytes then share such a suffix
inside it, and a twelfth of the positions are enough. Suffixes whose beginning no other
text has are left out first; only hashes of beginnings travel for that.

The rest is dealt out by beginning. Every batch becomes a suffix array, sorted by text. Arrays
of like size are merged, and each merge is scanned for long matches between neighbours, which
are then extended to the left. So a suffix is merged a logarithmic number of times, and one that
earlier texts cover in full leaves the index at once: a passage that very many texts
share stays a few entries. Every string of ``LENGTH`` bytes that an earlier text also has is cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.texts import mix, pieces, span_hasher, store, text_bytes
from paddock.session import new_run_dir
from paddock.sources.readers import read_table

LENGTH, BEGINNING = 50, 28
#: Bytes before a suffix at which a string of LENGTH bytes that holds its beginning can start.
REACH = LENGTH - BEGINNING
#: Positions of a string of LENGTH bytes at which a beginning fits into it.
_FITS = REACH + 1
#: Bits kept of a beginning's hash; two beginnings with one hash only cost a comparison.
HASH_BITS = 48
#: Text whose suffixes one task compares.
RANGE_BYTES = 8 << 20
#: Suffixes that a batch gathers before it becomes an array.
GATHERED = 500_000
#: Sorted suffixes whose surroundings are compared at once; more if one beginning has more.
COMPARED = 50_000
#: Text that is searched for suffixes at once.
INDEXED_BYTES = 1 << 20


def indexed_suffixes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Owner, position in all bytes and hashed beginning of the indexed suffixes, with
    the bytes and text starts they refer to."""
    data, starts = text_bytes(texts)
    places = max(len(data) - BEGINNING + 1, 0)
    at = np.arange(places)
    hashes = span_hasher(data)(at, at + BEGINNING)
    # The least hash of each stretch; the position in the low half settles ties for the first.
    least = (hashes >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)
    width = 1
    while width * 2 <= _FITS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < _FITS:
        least = np.minimum(least[:width - _FITS], least[_FITS - width:])
    inside = np.ones(len(least), bool)
    for start, end in zip(starts[:-1], starts[1:], strict=True):
        inside[max(start, end - LENGTH):end] = False  # a string from here would leave the text
    chosen = np.unique(least[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return (np.searchsorted(starts, chosen, side="right") - 1, chosen,
            (hashes[chosen] >> np.uint64(64 - HASH_BITS)).astype(np.int64), data, starts)


def hash_range(hashes: np.ndarray, ranges: int) -> np.ndarray:
    """Where hashed beginnings meet. Indexed suffixes have the least hashes around them, so most hashes
    are small; their low bits are even."""
    return hashes % ranges


class SuffixArray(NamedTuple):
    """Suffixes with the bytes around them: REACH before their start and LENGTH from it.

    ``at`` is the start in the text. Bit j of ``valid`` tells that the string starting j bytes
    before the suffix lies inside the text, and of ``open`` that no text with a smaller id is
    known to have that string.
    """

    around: np.ndarray
    ids: np.ndarray
    at: np.ndarray
    valid: np.ndarray
    open: np.ndarray

    def take(self, rows: np.ndarray) -> SuffixArray:
        return SuffixArray(*(column[rows] for column in self))

    def in_order(self) -> SuffixArray:
        """Sorted by the suffixes' text."""
        words = np.zeros((len(self.ids), -(-LENGTH // 8) * 8), np.uint8)
        words[:, :LENGTH] = self.around[:, REACH:]
        return self.take(np.lexsort(words.view(">u8").astype(np.uint64).T[::-1]))

    def shared_with_last(self) -> np.ndarray:
        """How many bytes each suffix has in common with the one before it."""
        differ = np.ones((len(self.ids), LENGTH + 1), bool)
        differ[1:, :LENGTH] = self.around[1:, REACH:] != self.around[:-1, REACH:]
        differ[:1, 0] = True
        return np.argmax(differ, axis=1)

    def spans(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Id, start and end of the bytes covered by strings that are no longer open."""
        closed = self.valid & ~self.open
        some = np.flatnonzero(closed)
        closed, at = closed[some], self.at[some]
        high = np.frexp(closed.astype(float))[1] - 1
        low = np.frexp((closed & -closed.astype(np.int64)).astype(float))[1] - 1
        return self.ids[some], at - high, at - low + LENGTH


def joined(arrays: list[SuffixArray]) -> SuffixArray:
    return SuffixArray(*(np.concatenate(columns) for columns in zip(*arrays, strict=True)))


def surroundings(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, at: np.ndarray, ids: np.ndarray) -> SuffixArray:
    """The suffixes at the positions ``at`` of the texts that begin at ``starts`` in ``data``."""
    begin, end = starts[owner], starts[owner + 1] - 1
    padded = np.concatenate((np.zeros(REACH, np.uint8), data, np.zeros(LENGTH, np.uint8)))
    around = np.lib.stride_tricks.sliding_window_view(padded, REACH + LENGTH)[at]
    offset = np.arange(-REACH, LENGTH)
    around[(offset < (begin - at)[:, None]) | (offset >= (end - at)[:, None])] = 0
    most, least = np.minimum(at - begin, REACH), np.maximum(at + LENGTH - end, 0)
    valid = np.where(most >= least, (2 << most) - (1 << least), 0).astype(np.uint32)
    return SuffixArray(around, ids, at - begin, valid, valid.copy())


def _after_smaller(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows have the key of a row with a smaller id."""
    later = np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys, kind="stable")
        firsts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
        least = np.minimum.reduceat(ids[order], firsts)
        later[order] = ids[order] > np.repeat(least, np.diff(firsts, append=len(order)))
    return later


def scan(array: SuffixArray) -> SuffixArray:
    """The array in order, with all strings closed that one of its texts with a smaller id has too.

    Only suffixes with equal beginnings can share one, so a stretch of the array is settled at a time.
    """
    array = array.in_order()
    common = np.zeros(len(array.ids), bool)
    for low in range(0, len(common), COMPARED):
        before = max(low - 1, 0)
        here = SuffixArray(*(column[before:low + COMPARED] for column in array))
        common[low:low + COMPARED] = here.shared_with_last()[low - before:] >= BEGINNING
    near = np.flatnonzero(common | np.append(common[1:], False))
    for some in stretches(near, ~common[near]):
        array.open[some] = _still_open(array.take(some))
    return array


def stretches(rows: np.ndarray, first: np.ndarray) -> list[np.ndarray]:
    """The rows in pieces of about COMPARED that begin where ``first`` is true."""
    firsts = np.flatnonzero(first)
    return np.split(rows, firsts[1:][np.diff(firsts // COMPARED) > 0])


def _still_open(group: SuffixArray) -> np.ndarray:
    """The strings of sorted suffixes that none of them with a smaller id has too.

    A string that starts j bytes before a suffix is shared by neighbours that have LENGTH - j bytes
    in common and the same j bytes before them.
    """
    left = np.zeros((_FITS, len(group.ids)), np.uint64)
    for j in range(1, _FITS):
        left[j] = mix(left[j - 1] * np.uint64(31) + group.around[:, REACH - j] + np.uint64(1))

    def strings(shared: np.ndarray, before: np.ndarray, j: int) -> np.ndarray:
        runs = np.cumsum(shared < LENGTH - j).astype(np.uint64)
        return mix(before + runs * np.uint64(0x9E3779B97F4A7C15))

    # Equal surroundings settle all strings at once; only the first of each kind are compared further.
    whole = mix(strings(group.shared_with_last(), left[REACH], 0) + group.valid)
    settled = _after_smaller(whole, group.ids)
    group.open[settled] = 0
    rest = np.flatnonzero(~settled)
    shared = group.take(rest).shared_with_last()
    for j in range(_FITS):
        inside = group.valid[rest] >> np.uint32(j) & np.uint32(1) == 1
        some = rest[inside]
        repeated = _after_smaller(strings(shared, left[j][rest], j)[inside], group.ids[some])
        group.open[some[repeated]] &= ~np.uint32(1 << j)
    return group.open


class IndexFamily:
    """Suffix arrays of geometrically growing size, and the ``spans`` found when they met."""

    def __init__(self):
        self.levels: list[SuffixArray] = []
        self.spans: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def add(self, array: SuffixArray) -> None:
        """Take in the array of a new batch and merge levels of like size."""
        self.levels.append(array)
        while len(self.levels) > 1 and len(self.levels[-2].ids) < 2 * len(self.levels[-1].ids):
            self._merge()

    def _merge(self) -> None:
        both = scan(joined([self.levels.pop(), self.levels.pop()]))
        covered = both.open == 0
        self.spans.append(both.take(covered).spans())
        self.levels.append(both.take(~covered))

    def finish(self) -> None:
        """Merge what is left, so that every two suffixes have met."""
        while len(self.levels) > 1:
            self._merge()
        self.spans += [level.spans() for level in self.levels]
        self.levels = []


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as bytes; near-sorted or small ones become short."""
    steps = np.diff(values.astype(np.int64), prepend=0)
    return len(values).to_bytes(8, "little") + pa.compress(
        np.ascontiguousarray(steps.view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size * 8, "zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, -1).T).view(np.int64).ravel())


def _shared_beginnings(texts: DataFrame, ranges: int) -> DataFrame:
    """``id`` and ``places`` (packed) of the suffixes whose beginning more than one text has.

    An id can have several rows, and a place can stand in two of them. Hashes travel as sorted packed
    arrays, one for each batch and hash range. Those that several texts of a batch have are known to
    be shared: they are spread over all ranges, and one of them stands for the batch in its own range.
    """
    def deal(found: list[tuple]) -> pa.RecordBatch:
        hashes, ids, at = (np.concatenate(c) for c in zip(*found, strict=True))
        found.clear()
        home = hash_range(hashes, ranges)
        order = np.lexsort((ids, hashes, home))
        hashes, ids, at = hashes[order], ids[order], at[order]
        first = np.diff(hashes, prepend=-1) != 0
        several = _shared(hashes, ids)
        edges = np.searchsorted(home[order], np.arange(ranges + 1))
        rows = []
        for part, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            here = np.arange(a, b)[(first | ~several)[a:b]]
            if len(here):
                rows.append((part, _pack(hashes[here]), _pack(ids[here]), _pack(at[here])))
        spread = np.flatnonzero(several)
        for some in np.array_split(spread, 1 + len(spread) // 10_000):
            if len(some):
                rows.append((int(hashes[some].sum() % ranges), None, _pack(ids[some]), _pack(at[some])))
        return _batch(rows, "part int, hashes binary, ids binary, places binary")

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for low, high in pieces(batch.column(1), INDEXED_BYTES):
                owner, at, hashes, _, starts = indexed_suffixes(batch.column(1).slice(low, high - low))
                waiting.append((hashes, batch.column(0).slice(low, high - low).to_numpy()[owner], at - starts[owner]))
                size += len(at)
                if size >= GATHERED:
                    yield deal(waiting)
                    waiting, size = [], 0
        if size:
            yield deal(waiting)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = []
        for batch in batches:
            for _, hashes, ids, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if hashes is None:
                    yield from _by_id(_unpack(ids), _unpack(at))
                else:
                    arrays.append((_unpack(hashes), _unpack(ids), _unpack(at)))
        if arrays:
            hashes, ids, at = (np.concatenate(c) for c in zip(*arrays, strict=True))
            order = np.lexsort((ids, hashes))
            shared = order[_shared(hashes[order], ids[order])]
            yield from _by_id(ids[shared], at[shared])

    return (texts.mapInArrow(index, "part int, hashes binary, ids binary, places binary")
            .repartition(ranges, "part").mapInArrow(meet, "id long, places binary"))


def _shared(hashes: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which rows have a hash that another id has too; equal hashes stand together, sorted by id."""
    if not len(hashes):
        return np.zeros(0, bool)
    firsts = np.flatnonzero(np.diff(hashes, prepend=-1))
    sizes = np.diff(firsts, append=len(hashes))
    return np.repeat(ids[firsts] != ids[firsts + sizes - 1], sizes)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(column, kinds[kind]) for column, (_, kind) in zip(
        zip(*rows, strict=True), fields, strict=True)], names=[name for name, _ in fields])


def _by_id(ids: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The places of each id as one row."""
    if len(ids):
        order = np.argsort(ids, kind="stable")
        ids, places = ids[order], places[order].astype(np.int64)
        edges = np.flatnonzero(np.append(True, np.diff(ids) != 0))
        yield _batch([(ids[a], places[a:b].tobytes()) for a, b in zip(edges, [*edges[1:], len(ids)], strict=True)],
                     "id long, places binary")


def _long_matches(candidates: DataFrame, ranges: int) -> DataFrame:
    """``id``, ``start`` and ``end`` of the strings around the ``places`` of a text that also
    stand around the places of a text with a smaller id. Spans of one text may overlap."""
    fields = "part int, around binary, ids binary, places binary, valid binary, open binary"

    def deal(arrays: list[SuffixArray]) -> pa.RecordBatch:
        array = joined(arrays)
        arrays.clear()
        array = scan(array)
        covered = array.open == 0
        ids, start, end = array.take(covered).spans()
        rows = [(int(ids[some].sum() % ranges), None, _pack(ids[some]), _pack(start[some]), _pack(end[some]), None)
                for some in np.array_split(np.arange(len(ids)), 1 + len(ids) // 10_000) if len(some)]
        array = array.take(~covered)
        beginning = np.zeros((len(array.ids), -(-BEGINNING // 8) * 8), np.uint8)
        beginning[:, :BEGINNING] = array.around[:, REACH:LENGTH]
        key = np.zeros(len(array.ids), np.uint64)
        for word in beginning.view(np.uint64).T:
            key = mix(key * np.uint64(31) + word)
        part = ((key >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        edges = np.searchsorted(part[order], np.arange(ranges + 1))
        for p, (a, b) in enumerate(zip(edges[:-1], edges[1:], strict=True)):
            if a < b:
                here = array.take(order[a:b])
                rows.append((p, pa.compress(here.around.tobytes(), "zstd", asbytes=True), *map(_pack, here[1:])))
        return _batch(rows, fields)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for batch in batches:
            for low, high in pieces(batch.column(1)):
                ids, texts, places = (c.slice(low, high - low) for c in batch.columns)
                data, starts = text_bytes(texts)
                places = [np.unique(np.frombuffer(b"".join(p), np.int64)) for p in places.to_pylist()]
                owner = np.repeat(np.arange(len(places)), [len(p) for p in places])
                at = np.concatenate(places) + starts[owner]
                for some in np.array_split(np.arange(len(at)), 1 + len(at) // GATHERED):
                    waiting.append(surroundings(data, starts, owner[some], at[some], ids.to_numpy()[owner[some]]))
                    size += len(some)
                    if size >= GATHERED:
                        yield deal(waiting)
                        waiting, size = [], 0
        if size:
            yield deal(waiting)

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        family = IndexFamily()
        for batch in batches:
            arrays = []
            for _, around, ids, *columns in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                ids = _unpack(ids)
                if around is None:
                    family.spans.append((ids, _unpack(columns[0]), _unpack(columns[1])))
                else:
                    size = len(ids) * (REACH + LENGTH)
                    text = np.frombuffer(pa.decompress(around, size, "zstd", asbytes=True), np.uint8)
                    at, valid, open_ = map(_unpack, columns)
                    family.add(SuffixArray(text.reshape(-1, REACH + LENGTH), ids, at,
                                           valid.astype(np.uint32), open_.astype(np.uint32)))
            yield from given(family)
        family.finish()
        yield from given(family)

    def given(family: IndexFamily) -> Iterator[pa.RecordBatch]:
        for ids, start, end in family.spans:
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], names=["id", "start", "end"])
        family.spans = []

    return (candidates.select("id", "text", "places").mapInArrow(index, fields)
            .repartition(ranges, "part").mapInArrow(meet, "id long, start int, end int"))


def repeated_spans(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id`` and ``spans`` (byte ``start`` and ``end``, in no order, some overlapping) of the texts
    with strings of ``LENGTH`` bytes that also occur in a text with a smaller id.

    Ids are integers and name one text each; rows with a null id, and null and short
    texts, have no spans.
    """
    folder = new_run_dir(docs.sparkSession, "repeats")
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")) \
        .where(F.col("id").isNotNull() & (F.octet_length("text") >= LENGTH))
    # A copy of an earlier text goes as a whole, whatever it holds, and shows nothing that the earlier text doesn't.
    digests = store(texts.select("id", F.octet_length("text").alias("end"), F.md5(F.col("text").cast("binary")).alias("digest")),
                    f"{folder}/digests")
    firsts = digests.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    copies = store(digests.join(firsts, "digest").where("id > first").select("id", "end"), f"{folder}/copies")
    ranges = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                 (digests.agg(F.sum("end")).first()[0] or 0) // RANGE_BYTES)
    originals = texts.join(copies, "id", "left_anti")
    places = store(_shared_beginnings(originals, ranges), f"{folder}/places")
    candidates = originals.join(places.groupBy("id").agg(F.collect_list("places").alias("places")), "id")
    spans = store(_long_matches(candidates, ranges), f"{folder}/spans")
    return (spans.unionByName(copies.select("id", F.lit(0).alias("start"), "end")).groupBy("id")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def cut_repeats(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_bytes`` of every text, and after its repeated strings are cut out: ``n_removed``
    bytes, ``n_spans`` (runs of removed bytes) and ``kept_sha256`` of what remains.

    One row per input row. A null text counts as empty.
    """
    def row(text: str, spans: list) -> tuple:
        data, kept, end, removed, count = text.encode(), [], -1, 0, 0
        for start, stop in sorted((s["start"], min(s["end"], len(data))) for s in spans):
            if start > end:
                kept.append(data[max(end, 0):start])
                count, end = count + 1, start
            removed, end = removed + max(0, stop - end), max(end, stop)
        return removed, count, hashlib.sha256(b"".join([*kept, data[end:]])).hexdigest()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high in pieces(batch.column(1)):
                part = batch.slice(low, high - low)
                removed, count, digest = zip(*map(row, part.column(1).to_pylist(), part.column(2).to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(removed, pa.int64()), pa.array(count, pa.int64()), pa.array(digest)],
                    names=["id", "n_removed", "n_spans", "cut_sha256"])

    texts = docs.select(F.col(id_column).alias("own"), F.col(id_column).cast("long").alias("id"),
                        F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    changed = store(texts.join(repeated_spans(docs, id_column, text_column), "id").select("id", "text", "spans").mapInArrow(
        cut, "id long, n_removed long, n_spans long, cut_sha256 string"), f"{new_run_dir(docs.sparkSession, 'cuts')}/texts") \
        .dropDuplicates(["id"])
    whole = texts.select("own", "id", F.octet_length("text").cast("long").alias("n_bytes"),
                         F.sha2(F.col("text").cast("binary"), 256).alias("whole_sha256"))
    none = F.lit(0).cast("long")
    return whole.join(changed, "id", "left").select(
        F.col("own").alias(id_column), "n_bytes", F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce("n_spans", none).alias("n_spans"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones."""
    return cut_repeats(read_table(spark, tables_dir, "documents"))
