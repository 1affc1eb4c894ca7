"""License scan, secret scan and sharding against plain versions."""

import base64
import collections
import hashlib
import re
import zlib

import pytest
from corpus import ODD, ascii_lower, sentence, table

from paddock.llm.cleaning import quality
from paddock.llm.licenses import TEMPLATES, compile_template, license_places, scan_licenses, words_of
from paddock.llm.secret_scan import _BASE62, redact_secrets, scan_secrets
from paddock.llm.sharding import Shard, assign_shards, even_tree, place, with_new_region

NOTICES = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}


def test_license_places_match_a_plain_word_search(spark):
    texts = [*ODD, "Under the MIT-License. CC BY-NC! under the mit license", "Apache License, Version 2.0",
             "under the emit license", "CC BY NC ND " * 3]
    got = {r["doc_id"]: r for r in scan_licenses(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text or ""))
        found = [(at, label) for label, phrase in NOTICES.items() for at in range(len(words))
                 if words[at:at + len(phrase.split())] == phrase.split()]
        expected = (len(words), len(found), min((f[0] for f in found), default=None),
                    max((f[0] for f in found), default=None), ",".join(sorted({f[1] for f in found})))
        assert tuple(got[i])[1:6] == expected
        assert 0 <= got[i]["score"] <= 1


@pytest.mark.parametrize("text, accepted", [
    ("alpha beta gamma delta omega", True), ("alpha beta delta omega", True), ("alpha beta gamma x omega", False),
    ("alpha beta one omega", True), ("alpha beta gamma one two omega", True), ("alpha beta gamma one omega end", True),
    ("alpha gamma delta omega", False)])
def test_template_regions(text, accepted):
    automaton = compile_template('Alpha beta <<beginOptional>>gamma<<endOptional>> <<var;match="delta|one|one two">> omega')
    assert bool(license_places(words_of(text), [("t", automaton)])) == accepted


def test_counted_words_and_wrong_markup():
    automaton = compile_template('start here <<var;match=".{1,2}">> stop')
    ends = [automaton.match_end(words_of(f"start here {'x ' * n}stop"), 0) for n in range(4)]
    assert ends == [None, 4, 5, None]
    for wrong in ("a <<beginOptional>>b", "<<beginOptional>>a<<endOptional>> b", "a b <<endOptional>> c"):
        with pytest.raises(ValueError):
            compile_template(wrong)


def test_licenses_are_accepted_whole_and_told_apart(spark):
    def filled(label):
        """A license's text with its markup resolved, in the usual capitals and layout."""
        plain = re.sub("<<(begin|end)Optional>>", "", TEMPLATES[label])
        plain = re.sub(r'<<var;match="\.\{0,1\}">>', "*", plain).replace('<<var;match="its|the">>', "its")
        return re.sub(r'<<var;match="\.\{1,12\}">>', "THE COPYRIGHT HOLDERS AND CONTRIBUTORS", plain)

    whole = ["mit", "isc", "bsd-2", "bsd-3"]
    mit = filled("mit")
    limited = mit.replace('The Software is provided', 'The Software shall be used for Good, not Evil. The Software is provided')
    texts = [f"Copyright (c) Someone\n\n{filled(label)}.\n" for label in whole]
    texts += [limited, mit[:400], "GNU Lesser General Public License, version 3", mit + "\n" + filled("bsd-3")]
    got = {r["doc_id"]: r["labels"] for r in scan_licenses(table(spark, texts)).collect()}
    assert limited != mit
    assert [got[i] for i in range(len(texts))] == [*whole, "", "", "lgpl-3", "bsd-3,mit"]


def test_secret_spans_match_plain_patterns(spark):
    # All credentials here are made up for the test.
    texts = [*ODD, 'é Password = "abcdefghijkl" x', "token: short secret=0123456789abcdef", "AKIA" * 6 + " AKIAshort",
             "apikey:api_key=" + "A1" * 9, "deadbeef" * 3 + "g" + "deadbeef", "toſen: aaaaaaaaaaaaaaaa"]
    got = {r["doc_id"]: r for r in scan_secrets(table(spark, texts)).collect()}
    patterns = (("assign", r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
                ("access", "AKIA[A-Z0-9]+", 0, 18), ("hex", "[0-9a-f]+", 0, 16))
    for i, text in enumerate(texts):
        spans = sorted((m.start(), order, f"{kind}:{m.start()}:{m.end()}")
                       for order, (kind, pattern, group, least) in enumerate(patterns)
                       for m in re.finditer(pattern, text or "") if len(m[group]) >= least)
        listed = ",".join(s[2] for s in spans)
        assert got[i]["base_sha256"] == hashlib.sha256(listed.encode()).hexdigest()
        assert [got[i][f"n_{k}"] for k, *_ in patterns] == [sum(s[1] == o for s in spans) for o in range(3)]


def test_checksummed_tokens_and_redaction(spark):
    # Made-up tokens: a body and its CRC-32 in base 62, once right and once wrong.
    body = base64.b32encode(b"invented for a test")[:30].decode().ljust(30, "x")
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digits = value // 62, _BASE62[value % 62] + digits
    right, wrong = f"ghp_{body}{digits}", f"ghp_{body[::-1]}{digits}"
    docs = table(spark, [f"x {right} y", f"x {wrong} y", None, "plain"])
    assert [r["spans"] for r in scan_secrets(docs).orderBy("doc_id").collect()] == ["checked:2:42", "", "", ""]
    clean = redact_secrets(docs).orderBy("doc_id")
    assert clean.columns == docs.columns
    assert [r["text"] for r in clean.collect()] == ["x [secret] y", f"x {wrong} y", None, "plain"]


def test_shards_slots_and_growth(spark):
    tree = even_tree(40)
    docs = table(spark, [*ODD, *(sentence(i, 3) for i in range(3000))])
    rows = assign_shards(docs, tree, with_new_region(tree)).collect()
    assert len(rows) == len(ODD) + 3000
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 40)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and set(slots) <= set(range(40))
    assert 20 < sum(r["grown_shard"] == 40 for r in rows) < 140
    first = next(r for r in rows if r["doc_id"] == 0)
    assert (first["size"], first["text_crc32"]) == (16, 0)


def test_a_weight_moves_rows_only_below_its_rack(spark):
    tree = [Shard(s.region, s.rack, s.number, 1.0 + s.number % 3) for s in even_tree(16)]
    changed = [s._replace(weight=9.0) if s.number == 5 else s for s in tree]
    keys = spark.range(4000)
    moved = keys.select(place(keys["id"], tree).alias("a"), place(keys["id"], changed).alias("b")).where("a != b").collect()
    assert moved
    region = {s.number: s.region for s in tree}
    rack = {s.number: s.rack for s in tree}
    assert all(region[r["b"]] == region[5] and (rack[r["a"]] != rack[r["b"]] or r["b"] == 5)
               or region[r["a"]] != region[r["b"]] == region[5] for r in moved)


def test_empty_tables(spark):
    empty = table(spark, ["x"]).limit(0)
    tree = even_tree(3)
    for result in (scan_licenses(empty), scan_secrets(empty), redact_secrets(empty),
                   assign_shards(empty, tree, with_new_region(tree))):
        assert result.count() == 0


@pytest.mark.parametrize("line, stays", [
    ("A plain sentence about one thing.", True), ("", True), ("Chapter 3", True), ("Costs rose 5% & fell again later on.", True),
    ("### $$$ buy *** now", False), ("WIN!!! NOW!!!", False), ("word " * 40, False), ("word " * 39, True),
    ("word " * 40 + "end.", True), ("слово " * 40 + "»", True),
    ("Home | News | Sport | Contact", False), ("Home > Shoes > Boots", False), ("News   Sport   Weather", False),
    ("  Read more ", False), ("Read more about this in the second part.", True),
    ("See https://example.org/a/long/path/to/a/page", False), ("The page https://example.org has a longer account of it.", True),
    ("All rights reserved 2020", False), ("He said that all rights reserved to the crown " + "were long gone, " * 20, True)])
def test_each_line_rule(spark, line, stays):
    kept = quality(table(spark, [f"First line.\n{line}\nLast line."])).first()["clean_text"]
    assert kept == (f"First line.\n{line}\nLast line." if stays else "First line.\nLast line.")
