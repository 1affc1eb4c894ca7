"""Near duplicates, repeated passages, benchmark overlaps and line cleaning."""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from corpus import ODD, ascii_lower, sentence, table
from pyspark.sql import functions as F

from paddock.llm import repeats
from paddock.llm.cleaning import quality
from paddock.llm.decontamination import find_overlaps, remove_overlapping
from paddock.llm.near_duplicates import keep_one_per_class, near_duplicate_classes
from paddock.llm.repeats import IndexFamily, cut_repeats, hash_range, indexed_suffixes, scan, surroundings


def replaced(text: str, every: int) -> str:
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split()))


def test_classes_match_all_pairs(spark):
    base = [sentence(i, 60 + i) for i in range(20)]
    texts = [*ODD, *base, *base[:5], *(replaced(t, 50) for t in base), *(replaced(t, 9) for t in base)]
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(t or "")) for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} for w in words]
    least = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((least[a], least[b]))
                least = [low if x == high else x for x in least]
    docs = table(spark, texts)
    assert {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(docs).collect()} == dict(enumerate(least))
    kept = keep_one_per_class(docs)
    assert kept.columns == docs.columns and {r["doc_id"] for r in kept.collect()} == set(least)
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_copies_among_pages_of_one_template(spark):
    # Made-up pages: nearly nine tenths of a page's words are the template's. The middle ones have near copies.
    template = sentence(1, 340)
    texts = [f"{template} {sentence(100 + i, 46)}" for i in range(600)]
    copies = {i: i - 20 for i in range(300, 320)}
    for copy, page in copies.items():
        texts[copy] = " ".join([*texts[page].split()[:-36], *sentence(900 + copy, 36).split()])
    for weigh_repeats in (False, True):
        found = near_duplicate_classes(table(spark, texts), weigh_repeats=weigh_repeats).collect()
        assert {r["doc_id"]: r["class_id"] for r in found} == {i: copies.get(i, i) for i in range(len(texts))}


def plain_cuts(texts: list, length: int = 50) -> dict:
    """What ``cut_repeats`` has to return for texts with the ids 0, 1, 2 and so on."""
    seen, expected = set(), {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 1, int)
        own = [data[k:k + length] for k in range(len(data) - length + 1)]
        for k, string in enumerate(own):
            if string in seen:
                gone[k:k + length] = 1
        seen.update(own)
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        expected[i] = (len(data), int(gone.sum()), int((np.diff(gone, prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest())
    return expected


def test_repeats_match_a_plain_search(spark):
    rng = random.Random(7)
    shared = [sentence(i, 14) for i in range(6)]
    texts = [*ODD, *(" ".join(rng.choice([sentence(900 + i, 9), *shared])[rng.randrange(30):] for _ in range(5)) for i in range(60)),
             shared[0][:50], shared[0][1:51], shared[0][:49], (shared[1] + "\0") * 3, "ab" * 90, "ab" * 40, "\0" * 80, "\0" * 90]
    base = [sentence(i, 40) for i in range(6)]
    texts += [*base, base[0], base[1][7:90] + " new end " + base[2][30:], "é" + base[3][:49], base[3][:50] + "x",
              "line " * 30, sentence(9, 5) + base[4] + base[4], "x" * 300, "yx" + "x" * 200,
              2 * f"some words before it all {base[5][20:80]} and others after that, "]
    docs = table(spark, texts)
    assert {r["doc_id"]: tuple(r)[1:] for r in cut_repeats(docs).collect()} == plain_cuts(texts)
    assert cut_repeats(docs.limit(0)).count() == 0


@pytest.mark.parametrize("partitions", [1, 4, 200])
@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_repeats_over_few_and_many_partitions(spark, partitions, coalesce):
    passage = "The same sentence stands here twice and is quite long, too. "
    texts = [passage * 2, passage * 2, "Something else. " + passage, None]
    settings = {"spark.sql.shuffle.partitions": str(partitions), "spark.sql.adaptive.coalescePartitions.enabled": coalesce}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        docs = table(spark, texts).select(F.col("doc_id").alias("id"), "text", "hashes")
        assert {r["id"]: tuple(r)[1:] for r in cut_repeats(docs, "id").collect()} == plain_cuts(texts)
        assert cut_repeats(docs.unionAll(docs), "id").count() == 8
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_hashed_beginnings_spread_evenly():
    _, _, hashes, _, _ = indexed_suffixes(pa.array([sentence(i, 2000) for i in range(40)]))
    sizes = np.bincount(hash_range(np.unique(hashes), 50), minlength=50)
    assert sizes.min() > 100 and sizes.max() < 1.5 * sizes.mean()


def test_a_scan_in_stretches_finds_the_same(monkeypatch):
    text = np.random.default_rng(5).integers(97, 99, 900, np.uint8)
    data = np.concatenate((text, text[100:700], text[300:]))
    starts = np.array([0, 901, 1501, len(data) + 1])
    at = np.arange(len(data) - 60)
    owner = np.searchsorted(starts, at, side="right") - 1
    whole = scan(surroundings(data, starts, owner, at, owner))
    monkeypatch.setattr(repeats, "COMPARED", 7)
    pieces = scan(surroundings(data, starts, owner, at, owner))
    assert (whole.open != whole.valid).any()
    assert all((a == b).all() for a, b in zip(whole, pieces, strict=True))


def test_levels_meet_once_each():
    """Arrays taken in one by one find what one scan over all of them finds."""
    rng = np.random.default_rng(3)
    data = rng.integers(97, 99, 4000, np.uint8)
    data[2000:2300], data[3000:3200] = data[100:400], data[150:350]
    starts = np.arange(0, 4001, 400)
    at = np.arange(0, 3990, 3)
    owner = np.searchsorted(starts, at, side="right") - 1
    family = IndexFamily()
    for some in np.array_split(np.arange(len(at)), 23):
        family.add(scan(surroundings(data, starts, owner[some], at[some], owner[some])))
    assert len(family.levels) < 10
    family.finish()
    whole = scan(surroundings(data, starts, owner, at, owner)).spans()
    found = [np.concatenate(c) for c in zip(*family.spans, strict=True)]
    assert len(whole[0]) and sorted(zip(*found, strict=True)) == sorted(zip(*whole, strict=True))


def test_overlaps_tolerate_replaced_words(spark):
    item = sentence(1, 25)
    texts = [*ODD, f"before {item} after", f"a b {replaced(item, 5)} c", f"a {replaced(item, 3)}", item.upper(),
             " ".join(item.split()[:20]), sentence(2, 300), item.split()[0]]
    docs = table(spark, texts)
    benchmark = spark.createDataFrame([(7, item), (8, None), (9, "two words")], "item_id long, text string")
    for seeds in (1 << 26, 1):  # at once, and in turns
        found = {r["doc_id"]: r for r in find_overlaps(docs, benchmark, broadcast_bytes=seeds * 2000).collect()}
        assert sorted(i - len(ODD) for i in found) == [0, 1, 3, 4]
        assert {r["item_id"] for r in found.values()} == {7}
        assert tuple(found[len(ODD)])[2:] == (1, 25, 1.0)
    assert remove_overlapping(docs, benchmark).count() == len(texts) - 4
    assert find_overlaps(docs, benchmark.limit(0)).count() == 0 == find_overlaps(docs.limit(0), benchmark).count()


def test_overlaps_match_a_plain_search_for_items_of_any_length(spark):
    rng = random.Random(12)
    items = [sentence(400 + size, size) for size in [*range(1, 14), 19, 20, 26]]
    texts = []
    for item in items:
        for changes in range(4):
            words = item.split()
            for at in rng.sample(range(len(words)), min(changes, len(words))):
                words[at] = "changed"
            texts.append(" ".join([sentence(len(texts), rng.randrange(9)), *words, sentence(900 + len(texts), 3)]))

    def similarity(text: str, item: str) -> float:
        own, wanted = ([w for w in re.split(r"[\W_]+", t.lower()) if w] for t in (text, item))
        stretch, best = min(len(wanted), 20), 0
        for start in range(1 - len(wanted), len(own)):
            equal = [0 <= start + i < len(own) and own[start + i] == w for i, w in enumerate(wanted)]
            best = max(best, *(sum(equal[i:i + stretch]) for i in range(len(wanted) - stretch + 1)))
        return best / stretch

    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in find_overlaps(table(spark, texts), benchmark).collect()}
    assert found == {(i, j) for i, text in enumerate(texts) for j, item in enumerate(items) if similarity(text, item) >= 0.8}


def test_quality_measures_match_a_plain_count(spark):
    text = "\n".join(sentence(i, 12) + "." for i in range(6))
    menu = "Home | News | Shop | About | Login"
    texts = [*ODD, text, text + "\n" + text, text + "\n" + "\n".join([menu] * 3), "\n".join([menu] * 12), "WOW!! " * 40,
             text + "\n" + text.split("\n")[2], text + "\nWe use cookies. Click here."]
    rows = {r["doc_id"]: r for r in quality(table(spark, texts)).collect()}
    for i, t in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        places = collections.defaultdict(list)
        for k in range(len(words) - 7):
            places[tuple(words[k:k + 8])].append(k)
        repeated = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(8)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert tuple(rows[i])[1:7] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t or "")),
                                       len(lines) - len(set(lines)), len(repeated), failed)
    kept = [i - len(ODD) for i, r in rows.items() if r["kept"]]
    assert sorted(kept) == [0, 2, 5, 6]
    assert rows[len(ODD) + 6]["clean_text"] == text
