"""Secret scan: keyword automaton first, anchored patterns near its hits, checksums last.

One Aho-Corasick pass over a text finds the places where a secret can start; a
pattern is tried only there. Token kinds that carry a checksum are reported only
if it is right, so look-alikes don't count.
"""

from __future__ import annotations

import hashlib
import re
import zlib

import ahocorasick
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from paddock.llm.texts import map_texts
from paddock.sources.readers import read_table

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_CHECKED = re.compile(r"(?:gh[opsur]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_EXTENDED_KEY = re.compile(r"xprv[1-9A-HJ-NP-Za-km-z]{107}(?![1-9A-HJ-NP-Za-km-z])")

MIN_ASSIGNED, MIN_ACCESS, MIN_HEX = 12, 18, 16
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
#: Every lower-case hexadecimal digit as "0", everything else as a space.
_HEX_SHAPE = bytes(48 if b in b"0123456789abcdef" else 32 for b in range(256))


def crc_matches(body: str, checksum: str) -> bool:
    """Whether the last six base-62 digits are the CRC-32 of what stands before."""
    value = 0
    for digit in checksum:
        value = value * 62 + _BASE62.index(digit)
    return value == zlib.crc32(body.encode())


def base58_matches(text: str) -> bool:
    """Whether a base-58 text ends with the first four bytes of its double SHA-256."""
    value = 0
    for digit in text:
        value = value * 58 + _BASE58.index(digit)
    raw = value.to_bytes(82, "big")
    return hashlib.sha256(hashlib.sha256(raw[:-4]).digest()).digest()[:4] == raw[-4:]


def keyword_automaton() -> ahocorasick.Automaton:
    """Maps each keyword's end to (kind, keyword length)."""
    automaton = ahocorasick.Automaton()
    for kind, words in {"assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
                        "access": ("akia",), "checked": ("gho_", "ghp_", "ghs_", "ghu_", "ghr_", "npm_"),
                        "xprv": ("xprv",)}.items():
        for word in words:
            automaton.add_word(word, (kind, len(word)))
    automaton.make_automaton()
    return automaton


def find_secrets(text: str, keywords: ahocorasick.Automaton) -> list[tuple[int, int, str]]:
    """Start, end and kind of every secret, by start and then kind as listed:
    assign, access, hex, checked, xprv. Matches of a kind never overlap."""
    single = text.encode("latin-1", "replace")  # one byte a code point, so positions hold
    spans = []
    done = dict.fromkeys(("assign", "access", "checked", "xprv"), 0)
    for last, (kind, length) in keywords.iter(single.lower().decode("latin-1")):
        start = last - length + 1
        if start < done[kind]:
            continue
        pattern = {"assign": _ASSIGN, "access": _ACCESS, "checked": _CHECKED, "xprv": _EXTENDED_KEY}[kind]
        found = pattern.match(text, start)
        if not found:
            continue
        done[kind] = found.end()
        if (kind == "assign" and len(found[1]) < MIN_ASSIGNED
                or kind == "access" and len(found[0]) < MIN_ACCESS
                or kind == "checked" and not crc_matches(found[1], found[2])
                or kind == "xprv" and not base58_matches(found[0])):
            continue
        spans.append((start, found.end(), kind))
    shape, at = single.translate(_HEX_SHAPE), 0
    while (at := shape.find(b"0" * MIN_HEX, at)) >= 0:
        end = _HEX.match(text, at).end()
        spans.append((at, end, "hex"))
        at = end
    order = ("assign", "access", "hex", "checked", "xprv")
    return sorted(spans, key=lambda s: (s[0], order.index(s[2])))


def _digest_text(spans: list[tuple[int, int, str]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Secrets in every text, one row per input row.

    Positions are code points, ends exclusive. ``n_assign``, ``n_access`` and
    ``n_hex`` count assigned values, access key ids and long hexadecimal runs;
    ``base_sha256`` is the SHA-256 of those spans written as ``kind:start:end``;
    ``spans`` lists them with the checksummed kinds. A null text counts as empty.
    """
    fields = [T.StructField("n_assign", T.LongType()), T.StructField("n_access", T.LongType()),
              T.StructField("n_hex", T.LongType()), T.StructField("base_sha256", T.StringType()),
              T.StructField("spans", T.StringType())]

    def build():
        keywords = keyword_automaton()

        def row(text: str | None) -> tuple:
            spans = find_secrets(text or "", keywords)
            kinds = [s[2] for s in spans]
            base = [s for s in spans if s[2] in ("assign", "access", "hex")]
            return (kinds.count("assign"), kinds.count("access"), kinds.count("hex"),
                    hashlib.sha256(_digest_text(base).encode()).hexdigest(), _digest_text(spans))

        return lambda texts: list(zip(*map(row, texts.to_pylist()), strict=True))

    return map_texts(docs, fields, build, id_column, text_column)


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in the text replaced by ``mark``;
    overlapping spans are replaced together. Null texts stay null."""
    @F.pandas_udf(T.StringType())
    def clean(texts):
        keywords = keyword_automaton()

        def one(text: str | None) -> str | None:
            kept, at = [], 0
            for start, end, _ in find_secrets(text or "", keywords):
                if start >= at:
                    kept += [text[at:start], mark]
                at = max(at, end)
            return "".join([*kept, text[at:]]) if kept else text

        return texts.map(one, na_action="ignore")

    return docs.withColumn(text_column, clean(text_column))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(read_table(spark, tables_dir, "documents"))
