"""Token counts equal those of the library for whole texts."""

import random

from corpus import ODD, table
from sentencepiece import SentencePieceProcessor

from paddock.llm.token_counts import TokenCounter, count_tokens, default_model


def library_counts(texts: list) -> list[int]:
    processor = SentencePieceProcessor(model_file=default_model())
    return [len(ids) for ids in processor.encode([t or "" for t in texts])]


def test_parts_of_a_text_add_up(spark):
    rng = random.Random(5)
    texts = ["".join(rng.choice("ab  e\n\tthe▁ é日本🎉\x00<s>ing1") for _ in range(rng.randrange(80))) for _ in range(3000)]
    with open(default_model(), "rb") as file:
        counter = TokenCounter(file.read(), part_chars=7, batch_chars=50)
    assert all("".join(p.removeprefix(counter.guard) if i else p for i, p in enumerate(counter.parts(t))) == t for t in texts)
    assert counter.count(texts).tolist() == library_counts(texts)


def test_counts_of_odd_and_long_texts(spark):
    texts = [*ODD, "the river </s> and <s>", "word " * 5000, "x" * 200_000, " " * 100_000]
    found = {r["doc_id"]: r for r in count_tokens(table(spark, texts), default_model()).collect()}
    assert [found[i]["n_tokens"] for i in range(len(texts))] == library_counts(texts)
    assert all(found[i]["n_bytes"] == len((t or "").encode()) for i, t in enumerate(texts))
    assert all(r["over_limit"] == (r["n_tokens"] > 4096) for r in found.values())


def test_no_rows_and_repeated_rows(spark):
    docs = table(spark, ["one two", None])
    assert count_tokens(docs.limit(0), default_model()).count() == 0
    assert count_tokens(docs.unionAll(docs), default_model()).count() == 4
