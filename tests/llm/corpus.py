"""Small made-up documents for the corpus operators, odd rows included."""

import random
import re

from pyspark.sql import types as T

# "score", "hashes" and "language" clash with names that operators compute with.
SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("lang", T.StringType()), T.StructField("score", T.StringType()),
                       T.StructField("hashes", T.StringType()), T.StructField("language", T.StringType())])

WORDS = ["river", "stone", "amber", "field", "cloud", "metal", "paper", "north", "seven", "light", "naïve", "日本"]


def sentence(seed: int, size: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(size))


def table(spark, texts: list, langs: list | None = None):
    rows = [(i, text, (langs or ["en"] * len(texts))[i], "x", None, "y") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


ODD = [None, "", " \n\t ", "a", "\x00 \x85 é", "ab " * 30_000, "same text here", "same text here", "🎉" * 40]
