"""From raw documents to token ids in five stages.

Every stage takes all rows that the one before it kept. Stages are written as Parquet
below the shared folder and read again, so a lost executor repeats at most one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.bpe import default_tokenizer, encode_texts
from paddock.llm.decontamination import remove_overlapping
from paddock.llm.language import keep_identified, train, usual_likelihoods
from paddock.llm.near_duplicates import keep_one_per_class
from paddock.llm.secret_scan import redact_secrets
from paddock.session import new_run_dir
from paddock.sources.readers import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents in no language that the labelled ones teach, and those without any letter:
    null and empty texts go here."""
    model = train(docs)
    return keep_identified(docs, *model, usual=usual_likelihoods(docs, *model))


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the least id of every group of exact and near copies."""
    return keep_one_per_class(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold passages of the benchmark; null items match nothing."""
    return remove_overlapping(docs, read_table(spark, sf_dir, "benchmark"))


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Blanks out secrets in the texts and counts their characters again; every document stays."""
    kind = docs.schema["n_chars"].dataType
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast(kind))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encodes every text and checks that decoding restores it."""
    return encode_texts(docs, default_tokenizer())


STAGES = [
    ("language identification", known_language),
    ("near-duplicate removal", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("secret removal", without_secrets),
    ("tokenization", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; returns the token ids of what remains."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage-{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
