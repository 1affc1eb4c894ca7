"""The corpus pipeline over made-up documents with odd rows, copies, a benchmark passage, a credential and foreign text."""

import os

import pandas as pd
from compare import data_dir
from corpus import ODD, sentence
from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_takes_effect(spark, scratch):
    learned = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet")).where("lang IS NOT NULL AND doc_id < 300")
    plain = [r["text"] for r in learned.where("length(text) BETWEEN 400 AND 3000 AND lang = 'en'").orderBy("doc_id").limit(12).collect()]
    item = " ".join(plain[1].split()[5:35])
    # The credential is made up.
    made = [*ODD, plain[0] + " More.", plain[2] + " password = abcdef123456XYZ789 ", "Вчера вечером мы долго гуляли по берегу реки.", sentence(1, 30)]
    rows = [(10_000 + i, text, None, "made", None) for i, text in enumerate(made)]
    docs = learned.select("doc_id", "text", "lang", "source", F.col("n_chars").cast("long").alias("n_chars")).unionAll(
        spark.createDataFrame(rows, COLUMNS))
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, "the")], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    out = corpus_pipeline.run(spark, scratch).toPandas().set_index("doc_id")
    first = learned.where(F.col("text") == plain[0]).agg(F.min("doc_id")).first()[0]
    assert first in out.index and not {10_000 + len(ODD), 10_000 + len(ODD) + 2} & set(out.index)
    assert not {r["doc_id"] for r in learned.where(F.col("text").contains(item)).collect()} & set(out.index)
    assert out["restored"].all() and out["n_tokens"].gt(0).all() and len(out) > 0.5 * learned.count()
    assert not {10_000, 10_001, 10_002} & set(out.index)  # no text to tell a language from


def test_stages_keep_columns_and_take_empty_tables(spark, scratch):
    docs = spark.createDataFrame(pd.DataFrame({"doc_id": [1], "text": ["x"], "lang": ["en"], "source": ["s"], "n_chars": [1]}), COLUMNS)
    docs.limit(0).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, sentence(1, 20))], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs.limit(0), scratch).columns == docs.columns
    assert corpus_pipeline.run(spark, scratch).count() == 0
