"""Language identification, scoring and tokenization."""

import collections
import hashlib
import math
import os
import re
import tracemalloc

import numpy as np
import pyarrow as pa
from compare import data_dir
from corpus import ODD, ascii_lower, sentence, table
from tokenizers import Tokenizer

from paddock.llm.bpe import default_tokenizer, encode_texts, round_trip
from paddock.llm.language import identify, keep_identified, language_id, likelihoods, train, usual_likelihoods
from paddock.llm.lm_scoring import build_filter, score_texts


def test_held_out_language_accuracy(spark):
    tables = data_dir("sf0.001")
    found = language_id(spark, tables).where("held_out")
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet")).where("lang is not null")
    right = found.join(docs.select("doc_id", "lang"), "doc_id").selectExpr("avg(int(lang = lang_pred))").first()[0]
    assert right > 0.97


def test_language_of_odd_texts(spark):
    texts = ["the river and the stone", "der fluss und der stein", *ODD, "123 !?"]
    docs = table(spark, texts, ["en", "de", *[None] * (len(ODD) + 1)])
    languages, matrix = train(docs)
    assert languages == ["de", "en"]
    found = {r["doc_id"]: r for r in identify(docs, languages, matrix).collect()}
    assert [found[i]["lang_pred"] for i in range(2)] == ["en", "de"]
    for i, text in enumerate(texts):
        assert (found[i]["lang_pred"] == "und") == (not any(map(str.isalpha, text or "")))
        assert 0 <= found[i]["score"] <= 1
    kept = keep_identified(docs, languages, matrix)
    assert kept.columns == docs.columns and 0 < kept.count() < len(texts)
    nobody, nothing = train(docs.limit(0))
    assert {r["lang_pred"] for r in identify(docs, nobody, nothing).collect()} == {"und"}


def test_texts_in_unlearned_languages_are_dropped(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    # Made-up sentences in languages without labelled rows, and random letters.
    foreign = ["Вчера вечером мы долго гуляли по берегу реки и говорили о новой книге.",
               "昨日の夜、私たちは川のほとりを長い間歩きながら新しい本について話しました。",
               "Wczoraj wieczorem długo spacerowaliśmy brzegiem rzeki i rozmawialiśmy o nowej książce.",
               "Ieri sera abbiamo passeggiato a lungo sulla riva del fiume parlando degli ultimi libri che gli amici ci "
               "hanno consigliato, poi siamo tornati a casa perché cominciava a piovere e faceva freddo.",
               "xqzv kjwpt bvnmq zzgh wqpkd jfhgx vbnqz ptkwj qxzvk hgfjd mnbvq wzxkp"]
    model = train(docs)
    usual = usual_likelihoods(docs, *model)
    assert keep_identified(table(spark, foreign), *model, usual=usual).count() == 0
    assert keep_identified(docs, *model, usual=usual).count() > 0.99 * keep_identified(docs, *model).count()


def test_memory_of_likelihoods_follows_a_few_texts():
    texts = pa.array(["some words of a long text " * 1_000] * 80)
    matrix = np.random.default_rng(1).random((3, 1 << 10), np.float32)
    tracemalloc.start()
    try:
        sums, seen = likelihoods(texts, matrix)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 50e6
    one, grams = likelihoods(texts[:1], matrix)
    assert (sums == one).all() and (seen == grams).all()


def test_base_scores_match_a_plain_count(spark):
    texts = [*ODD, *(sentence(i, 40) for i in range(30)), "Unknown words only"]
    docs = table(spark, texts)
    training = docs.where("doc_id % 3 != 0")
    # Few words fit the shared table, so most counts come from the join.
    got = {r["doc_id"]: r for r in score_texts(docs, training, frequent_words=5).collect()}
    words = [[*re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(t or "")), "\n"] for t in texts]
    counts = collections.Counter(w for i, ws in enumerate(words) if i % 3 for w in ws)
    total = sum(counts.values())
    for i, ws in enumerate(words):
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in ws)
        assert (got[i]["n_tokens"], got[i]["n_known"], got[i]["train_tokens"]) == \
            (len(ws), sum(counts[w] > 0 for w in ws), total)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and got[i]["score"] < 0
    whole, sliced = ({r["doc_id"]: r["score"] for r in score_texts(docs, training, filter_bytes=size).collect()}
                     for size in (1 << 26, 20_000))
    assert whole == sliced
    assert score_texts(docs, docs.limit(0)).agg({"n_known": "sum"}).first()[0] == 0
    assert score_texts(docs.limit(0), docs).count() == 0


def test_no_text_is_more_than_certain(spark):
    for texts in ([None] * 4, ["a"] * 7, ["a b"] * 5 + ["a c"] * 2, ["a a a a a a a"] * 3):
        docs = table(spark, texts)
        assert all(r["score"] < 0 for r in score_texts(docs, docs).collect())


def test_filter_returns_rounded_counts(spark):
    rng = np.random.default_rng(1)
    grams = rng.integers(-2**63, 2**63, 3000)
    counts = rng.integers(1, 3000, 3000)
    rows = spark.createDataFrame([(int(g), int(n)) for g, n in zip(grams, counts)], "gram long, n long")
    found = build_filter(rows).counts(grams.view(np.uint64))
    exact = np.where(counts > 1, 1.5 * 2.0 ** np.floor(np.log2(counts)), 0)
    assert (found >= exact).all() and (found == exact).mean() > 0.95
    once = spark.createDataFrame([(int(g), 1) for g in grams], "gram long, n long")
    assert (build_filter(once).counts(grams.view(np.uint64)) >= 1).all()
    sliced = build_filter(rows, filter_bytes=12_000)
    assert len(sliced.slices) > 1 and (sliced.counts(grams.view(np.uint64)) == found).all()


def test_tokens_equal_the_tokenizers_library(spark):
    texts = [*ODD, "It's we'LL  go\n\n now <|endoftext|>x", "½²Ⅷ一二 \x1c\x85", "x" * 5000, sentence(3, 200)]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    docs = table(spark, texts)
    got = {r["doc_id"]: r for r in round_trip(docs, default_tokenizer()).collect()}
    encoded = {r["doc_id"]: r for r in encode_texts(docs, default_tokenizer()).collect()}
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        assert encoded[i]["ids"] == ids and encoded[i]["restored"]
        assert tuple(got[i])[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                     hashlib.sha256(decoded.encode()).hexdigest())
    assert round_trip(docs.limit(0), default_tokenizer()).count() == 0
