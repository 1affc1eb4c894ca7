"""The dataset manifest against plain lists of digests, level by level."""

from collections import defaultdict
from hashlib import sha256

from corpus import ODD, table
from pyspark.sql import functions as F

from paddock.llm.manifest import beside, continued, dataset_manifest, grow, height, steps, with_leaf

COLUMNS = ("doc_id", "source", "text")


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(values: tuple) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        last = levels[-1]
        levels.append([digest("".join(last[i:i + 16])) for i in range(0, len(last), 16)])
    return levels


def proof(levels: list[list[str]], place: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        run = place // 16 * 16
        found.append("".join(level[run:place] + level[place + 1:run + 16]))
        place //= 16
    return found


def test_every_row_is_proven(spark):
    texts = [*ODD, *(f"Text {i}" for i in range(4991))]
    sources = {0: None, 1: None, 2: "", 3: "é", 4: "z"}  # all others share one source, of more than a block
    docs = table(spark, texts).withColumn("source", F.expr(
        "CASE WHEN doc_id < 2 THEN NULL WHEN doc_id = 2 THEN '' WHEN doc_id = 3 THEN 'é' WHEN doc_id = 4 THEN 'z' ELSE 'hot' END"))
    docs = docs.withColumn("now", F.when(F.col("doc_id") % 7 == 0, F.lower("text")).otherwise(F.col("text")))
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[sources.get(i, "hot")].append((i, text))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf((i, s, text)) for i, text in groups[s]]) for s in names}
    top = tree([trees[s][-1][0] for s in names])
    found = {r["doc_id"]: r for r in dataset_manifest(docs, {"text": "now"}, COLUMNS).collect()}
    assert len(found) == len(texts)
    for s in names:
        for place, (i, text) in enumerate(groups[s]):
            row = found[i]
            assert (row["leaf"], row["subroot"], row["root"]) == (trees[s][0][place], trees[s][-1][0], top[-1][0])
            assert row["proof"] == proof(trees[s], place) + proof(top, names.index(s))
            assert row["verified"] == (i % 7 > 0 or (text or "").lower() == (text or ""))


def test_a_version_shares_all_but_its_way():
    leaves = [digest(str(i)) for i in range(300)]
    top = grow(leaves, height(300))
    way = steps(299, height(300))
    changed = with_leaf(top, way, digest("new"))
    assert changed.digest == tree([*leaves[:-1], digest("new")])[-1][0] == continued(digest("new"), beside(top, way))
    assert changed.children[0] is top.children[0]
    assert with_leaf(top, way, leaves[-1]).digest == top.digest


def test_repeated_and_missing_rows(spark):
    docs = table(spark, ["one", "two"]).withColumn("source", F.lit("s"))
    twice = dataset_manifest(docs.unionAll(docs).withColumn("doc_id", F.expr("nullif(doc_id, 1)")), columns=COLUMNS).collect()
    assert len(twice) == 4 and all(r["verified"] for r in twice) and len({r["root"] for r in twice}) == 1
    assert dataset_manifest(docs.limit(0), columns=COLUMNS).count() == 0
    alone = dataset_manifest(docs.limit(1), columns=COLUMNS).first()
    assert alone["leaf"] == alone["subroot"] == alone["root"] == alone["folded_root"] and alone["proof"] == []
