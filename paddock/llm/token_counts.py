"""Token counts of texts with a sentence-piece tokenizer.

Only the counts leave the workers. Texts are encoded in batches of about equal bytes,
and a long text is cut into parts first, so that neither a batch nor a text decides how
much memory a worker needs. A cut is safe between two characters that stand side by side
in no token of the vocabulary: no merge can ever cross it.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from sentencepiece import SentencePieceProcessor

from paddock.llm.texts import map_texts
from paddock.sources.readers import read_table

#: Characters after which the next safe place in a text is cut.
PART_CHARS = 1 << 15
#: Characters encoded in one call.
BATCH_CHARS = 1 << 18
#: Tokens that fit into one training sequence.
TOKEN_LIMIT = 4096


class TokenCounter:
    """Counts tokens as the library does for whole texts.

    The tokenizer has to take texts as they are; one that rewrites white space or
    characters before it splits them is refused.
    """

    def __init__(self, model: bytes, part_chars: int = PART_CHARS, batch_chars: int = BATCH_CHARS):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.part_chars, self.batch_chars = part_chars, batch_chars
        if self.processor.encode("ﬁ  a ", out_type=str) == self.processor.encode("fi a", out_type=str):
            raise ValueError("the tokenizer normalises texts, so parts can't be counted apart")
        size = self.processor.get_piece_size()
        tokens = [self.processor.id_to_piece(i).replace("▁", " ") for i in range(size)
                  if not (self.processor.is_control(i) or self.processor.is_byte(i) or self.processor.is_unknown(i))]
        self.joined = {token[i:i + 2] for token in tokens for i in range(len(token) - 1)}
        # The library puts a space before every text. A character that no token holds keeps it away from a part.
        known = set("".join(tokens))
        self.guard = next(c for c in map(chr, range(1, 0x3000)) if c not in known)
        self.guard_tokens = len(self.processor.encode(self.guard))

    def parts(self, text: str) -> Iterator[str]:
        """The text cut at safe places; all parts but the first start with the guard."""
        start, guard = 0, ""
        while len(text) - start > self.part_chars:
            cut = start + self.part_chars
            while cut < len(text) and text[cut - 1:cut + 1].replace("▁", " ") in self.joined:
                cut += 1
            yield guard + text[start:cut]
            start, guard = cut, self.guard
        if start < len(text):
            yield guard + text[start:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        batch, owners, chars = [], [], 0

        def encode() -> None:
            for owner, ids in zip(owners, self.processor.encode(batch, num_threads=1), strict=True):
                counts[owner] += len(ids)

        for owner, text in enumerate(texts):
            for number, part in enumerate(self.parts(text)):
                counts[owner] -= self.guard_tokens if number else 0
                batch.append(part)
                owners.append(owner)
                chars += len(part)
                if chars >= self.batch_chars:
                    encode()
                    batch, owners, chars = [], [], 0
        encode()
        return counts


@lru_cache(maxsize=1)
def _open_counter(model: bytes) -> TokenCounter:
    """One counter for a worker process."""
    return TokenCounter(model)


def default_model(folder: str | None = None) -> str:
    """The sentence-piece model in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def count_tokens(docs: DataFrame, model_file: str, limit: int = TOKEN_LIMIT,
                 id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` of every text, and whether it is ``over_limit``.

    One row per input row, repeated ones included; begin, end and other added tokens aren't
    counted. A null text counts as empty and has none. No other column is read.
    """
    with open(model_file, "rb") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())
    fields = [T.StructField("n_bytes", T.LongType()), T.StructField("n_tokens", T.LongType())]

    def build():
        counter = _open_counter(shared.value)

        def compute(texts: pa.Array) -> list:
            plain = texts.fill_null("")
            return [pc.binary_length(plain).cast(pa.int64()), counter.count(plain.to_pylist())]

        return compute

    return map_texts(docs, fields, build, id_column, text_column).withColumn("over_limit", F.col("n_tokens") > limit)


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The token count of every document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), default_model())
