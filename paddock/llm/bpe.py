"""Byte-pair encoding by a tokenization automaton.

The merges of a byte-level tokenizer file are compiled, one after the other, into a
deterministic automaton whose arcs are labelled with tokens and whose paths are
exactly the token sequences that the merges produce. A merge (u, v) adds one gadget:
arcs labelled uv beside every path u v, and a copy of the state behind u from which
v can no longer be read. All arcs with one label lead to one state, so a merge adds
one state, stored as "the older state, without v"; its arcs are looked up by that
rule instead of being copied. Encoding walks this table for each pre-split word, and
decoding writes out the labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
import os
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from paddock.llm.texts import map_texts
from paddock.sources.readers import read_table

#: How a byte-level tokenizer splits text into words before merging.
_WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Encoded words a worker process remembers, at some 300 bytes each; the memory starts afresh beyond it.
REMEMBERED_WORDS = 200_000


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a tokenizer file:
    printable Latin-1 characters for themselves, the others from code point 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*plain}))}


class TokenAutomaton:
    """``labels[t]`` holds the bytes of token t. State 0 is the start; ``older[s]`` and
    ``without[s]`` describe state s; ``target[t]`` is the state behind every arc t."""

    def __init__(self, tokenizer: dict):
        model, symbols = tokenizer["model"], byte_symbols()
        ids = model["vocab"]
        self.special = {t["content"]: t["id"] for t in tokenizer.get("added_tokens", [])}
        size = 1 + max([*ids.values(), *self.special.values()])
        self.labels = [b""] * size
        for text, token in ids.items():
            if text not in self.special:
                self.labels[token] = bytes(symbols[c] for c in text)
        for text, token in self.special.items():
            self.labels[token] = text.encode()
        self.target, self.left, self.born = [0] * size, [-1] * size, [0] * size
        self.older, self.without = [0], [-1]
        self.arcs = {bytes([b]): ids[c] for c, b in symbols.items() if c in ids}
        for merge in model["merges"]:
            first, second = merge if isinstance(merge, list) else merge.split(" ")
            self._add_gadget(ids[first], ids[second], ids[first + second])
        self.longest: dict[bytes, int] = {}  # by the first three bytes of an arc's label
        for label in self.arcs:
            self.longest[label[:3]] = max(len(label), self.longest.get(label[:3], 0))
        self.known: dict[int, bool] = {}

    def _add_gadget(self, first: int, second: int, merged: int) -> None:
        behind = self.target[first]
        if not self.reads(behind, second):
            return  # earlier merges never leave these two side by side
        if self.labels[merged] in self.arcs:
            raise ValueError(f"two merges make token {merged}")
        self.arcs[self.labels[merged]] = merged
        self.target[merged] = self.target[second]
        self.left[merged] = first
        self.older.append(behind)
        self.without.append(second)
        self.target[first] = self.born[merged] = len(self.older) - 1

    def reads(self, state: int, token: int) -> bool:
        """Whether the state has an arc for the token."""
        while state or self.born[token]:
            if self.born[token] >= state:
                token = self.left[token]  # the arc was added where its first part could be read
            elif self.without[state] == token:
                return False
            else:
                state = self.older[state]
        return True

    def encode_word(self, word: bytes) -> list[int]:
        """The labels of the only path that spells the word.

        Longer arcs are tried first; a position from which no path goes on is
        remembered with the state, so a long word takes time in proportion to it.
        """
        path: list[int] = []
        ends, at, state, dead = [0], 0, 0, set()
        arcs, known, target, longest = self.arcs, self.known, self.target, self.longest
        most = len(word)
        while at < len(word):
            for length in range(min(most, longest.get(word[at:at + 3], 2), len(word) - at), 0, -1):
                token = arcs.get(word[at:at + length])
                if token is None or dead and (at + length, token) in dead:
                    continue
                key = state << 20 | token
                allowed = known.get(key)
                if allowed is None:
                    allowed = known[key] = self.reads(state, token)
                if allowed:
                    path.append(token)
                    at += length
                    ends.append(at)
                    state, most = target[token], len(word)
                    break
            else:
                if not path:
                    raise ValueError("a byte of the word has no token")
                dead.add((at, path[-1]))
                path.pop()
                ends.pop()
                most, at = at - ends[-1] - 1, ends[-1]
                state = target[path[-1]] if path else 0
        return path


class Codec:
    """Encodes and decodes whole texts; it remembers the words it has encoded."""

    def __init__(self, tokenizer: dict):
        self.automaton = TokenAutomaton(tokenizer)
        self.words = regex.compile(_WORDS)
        special = sorted(self.automaton.special, key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        self.memory: dict[str, bytes] = {}

    def _ids(self, word: str) -> bytes:
        if len(self.memory) >= REMEMBERED_WORDS:
            self.memory.clear()
            self.automaton.known.clear()
        ids = np.array(self.automaton.encode_word(word.encode()), "<u4").tobytes()
        self.memory[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers. Names of special
        tokens inside a text become those tokens."""
        parts, at = [], 0
        for found in self.special.finditer(text) if self.special else ():
            parts += [self._plain(text[at:found.start()]),
                      self.automaton.special[found[0]].to_bytes(4, "little")]
            at = found.end()
        return b"".join([*parts, self._plain(text[at:])])

    def _plain(self, text: str) -> bytes:
        words, memory = self.words.findall(text), self.memory
        try:
            return b"".join(map(memory.__getitem__, words))
        except KeyError:
            return b"".join([memory.get(w) or self._ids(w) for w in words])

    def decode(self, ids: bytes) -> str:
        labels = self.automaton.labels
        return b"".join(map(labels.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=1)
def _open_codec(tokenizer: str) -> Codec:
    """One codec for a worker process, so tasks share the words it remembers."""
    return Codec(json.loads(tokenizer))


def _codec_builder(docs: DataFrame, tokenizer_file: str):
    """Sends the tokenizer file to every executor once; returns a function opening it there."""
    with open(tokenizer_file, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    return lambda: _open_codec(shared.value)


def encode_texts(docs: DataFrame, tokenizer_file: str,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_tokens`` and ``ids`` of every text, and whether decoding gives it back
    (``restored``). A null text counts as empty."""
    open_codec = _codec_builder(docs, tokenizer_file)
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.ArrayType(T.IntegerType())),
              T.StructField("restored", T.BooleanType())]

    def build():
        codec = open_codec()

        def row(text: str | None) -> tuple:
            ids = codec.encode(text or "")
            return len(ids) // 4, np.frombuffer(ids, "<i4"), codec.decode(ids) == (text or "")

        return lambda texts: list(zip(*map(row, texts.to_pylist()), strict=True))

    return map_texts(docs, fields, build, id_column, text_column)


def round_trip(docs: DataFrame, tokenizer_file: str,
               id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encodes every text and decodes the ids again: ``n_tokens`` and the SHA-256 of
    the ids (little-endian unsigned 32-bit integers) and of the decoded text.
    A null text counts as empty."""
    open_codec = _codec_builder(docs, tokenizer_file)
    fields = [T.StructField("n_tokens", T.LongType()), T.StructField("ids_sha256", T.StringType()),
              T.StructField("decoded_sha256", T.StringType())]

    def build():
        codec = open_codec()

        def row(text: str | None) -> tuple:
            ids = codec.encode(text or "")
            return (len(ids) // 4, hashlib.sha256(ids).hexdigest(),
                    hashlib.sha256(codec.decode(ids).encode()).hexdigest())

        return lambda texts: list(zip(*map(row, texts.to_pylist()), strict=True))

    return map_texts(docs, fields, build, id_column, text_column)


def default_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and digests of ids and decoded text for every document."""
    return round_trip(read_table(spark, tables_dir, "documents"), default_tokenizer())
