"""Conversation repair against an exhaustive search. All turns are made up for the tests."""

import hashlib
import random
import re

from pyspark.sql import types as T

from paddock.llm.conversations import apply_edits, cheapest_edits, repair_report, repaired_turns

# "place", "second" and "same" clash with names that the repair computes with.
SCHEMA = "conv_id long, turn long, role string, text string, place string, second int, same string"


def conversations(spark, turns: list[tuple]):
    return spark.createDataFrame([(*t, "x", 1, None) for t in turns], SCHEMA)


def exhaustive(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Tries every edit of every turn, with insertions before and after each."""
    best = [(10**9, "")]

    def go(at: int, roles: str, edits: str, cost: int) -> None:
        if cost > best[0][0] or not re.fullmatch("(s?(ua)*u?)?", roles):
            return
        if at == len(turns):
            if re.fullmatch("(s?(ua)+)?", roles):
                best[0] = min(best[0], (cost, edits))
        else:
            initial, must_go, truncated = turns[at]
            go(at + 1, roles, edits + "D", cost + 3)
            if not must_go:
                if initial:
                    go(at + 1, roles + initial, edits + "K", cost + truncated)
                for role in "ua":
                    go(at + 1, roles + role, edits + "R", cost + 2 + truncated)
        for role in "ua":
            go(at, roles + role, edits + "I", cost + 2)

    go(0, "", "", 0)
    return best[0]


def test_edits_are_the_cheapest_and_first_in_the_alphabet():
    rng = random.Random(11)
    for size in [0, 1, 2, 3, 4] * 60:
        turns = [(rng.choice(["s", "u", "a", "t", ""]), rng.random() < 0.15, rng.random() < 0.3) for _ in range(size)]
        assert cheapest_edits(turns) == exhaustive(turns), turns


def test_a_long_conversation():
    cost, edits = cheapest_edits([("u", False, False), ("a", False, True)] * 1500 + [("u", False, False)])
    assert cost == 1502 and edits == "K" * 3001 + "I"


def test_faults_and_repair(spark):
    turns = conversations(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello there"), (1, 1, "user", "Hello there"), (1, 4, "assistant", "Hi! \n"),
        (2, 3, "assistant", "Good day."), (3, 0, "user", "\t "), (4, None, None, None), (5, 0, "user", "a."), (5, 1, "assistant", "b.")])
    everyone = turns.select("conv_id").union(spark.createDataFrame([(9,), (9,), (None,)], "conv_id long"))
    found = {r["conv_id"]: tuple(r)[1:] for r in repair_report(turns, everyone).collect()}
    digest = {key: hashlib.sha256(text.encode()).hexdigest() for key, text in {
        1: "system:Be kind.\nuser:Hello there\nassistant:Hi! \n", 2: "user:\nassistant:Good day.", 5: "user:a.\nassistant:b.", 0: ""}.items()}
    assert found == {1: (2, 0, 1, 1, 1, 4, "KKDK", digest[1]), 2: (0, 0, 0, 0, 0, 2, "IK", digest[2]),
                     3: (0, 1, 0, 0, 0, 3, "D", digest[0]), 4: (0, 1, 0, 0, 0, 3, "D", digest[0]),
                     5: (0, 0, 0, 0, 0, 0, "KK", digest[5]), 9: (0, 0, 0, 0, 0, 0, "", digest[0]),
                     None: (0, 0, 0, 0, 0, 0, "", digest[0])}
    rows = [tuple(r) for r in repaired_turns(turns).where("conv_id = 2").orderBy("place").collect()]
    assert rows == [(2, 0, "I", "user", ""), (2, 1, "K", "assistant", "Good day.")]


def test_repaired_conversations_are_sound(spark):
    rng = random.Random(2)
    turns = conversations(spark, [(rng.randrange(40), rng.randrange(9), rng.choice(["user", "assistant", "system", "tool", "", None]),
                                   rng.choice(["One.", "Two!", "three", "", None, "long " * 20_000])) for _ in range(300)])
    kept = {}
    for r in repaired_turns(turns).orderBy("place").collect():
        kept[r["conv_id"]] = kept.get(r["conv_id"], "") + r["role"][0]
    assert kept and all(re.fullmatch("s?(ua)+", roles) for roles in kept.values())


def test_no_turns(spark):
    nothing = spark.createDataFrame([], T.StructType(conversations(spark, [(1, 1, "user", "a.")]).schema.fields))
    assert repair_report(nothing, nothing).count() == 0 and repaired_turns(nothing).count() == 0
    assert list(apply_edits("", [])) == []
