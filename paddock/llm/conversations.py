"""Repair of conversations whose turns don't follow each other as they should.

A sound conversation starts with a system turn or none, and then user and assistant take
turns, the assistant last. Every turn may be kept, get another role or be deleted, and
empty turns may be inserted. The cheapest edits come from a shortest path through a
graph with a node for each turn and role of the turn before it. The weight of a path
is one whole number: its high digits are the cost, and its low digits spell the edits, one
fixed-width digit a letter, zeros behind the last. The least number is thus the
lowest cost and, among equals, the first spelling in the alphabet.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from paddock.llm.texts import pieces

RELABEL_COST, INSERT_COST, DELETE_COST, TRUNCATED_COST = 2, 2, 3, 1
#: Initials of the roles that may follow each role; "" is the start.
FOLLOWERS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Roles that a turn can be given or inserted with.
GIVEN_ROLES = {"u": "user", "a": "assistant"}
WHITE_SPACE = " \t\n\v\f\r"
#: Rows sent back to Spark at once.
BATCH_ROWS = 1000


def cheapest_edits(turns: list[tuple[str, bool, bool]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits: Keep, Rerole, Delete, Insert.

    A turn is given by its role's initial, whether it has to go, and whether it is
    truncated. Time grows with the square of a conversation's length, in steps of
    big-number arithmetic: a second for some ten thousand turns.
    """
    # At most two turns are inserted at one place: four would only repeat a user and an assistant.
    width = 8 * (3 * len(turns) + 2)
    letters, never = (1 << width) - 1, 1 << width + 64

    def before(letter: str, cost: int, rest: int) -> int:
        return (cost + (rest >> width) << width) | ord(letter) << width - 8 | (rest & letters) >> 8

    def given(role: str) -> list[str]:
        return [r for r in FOLLOWERS[role] if r in GIVEN_ROLES]

    def with_inserts(best: dict[str, int]) -> dict[str, int]:
        for _ in range(2):
            best = {role: min(rest, *(before("I", INSERT_COST, best[r]) for r in given(role)))
                    for role, rest in best.items()}
        return best

    best = with_inserts({"": 0, "a": 0, "s": never, "u": never})
    for initial, must_go, truncated in reversed(turns):
        ways = {role: [before("D", DELETE_COST, best[role])] for role in best}
        if not must_go:
            extra = TRUNCATED_COST * truncated
            for role, options in ways.items():
                options += [before("R", RELABEL_COST + extra, best[r]) for r in given(role)]
                if initial and initial in FOLLOWERS[role]:
                    options.append(before("K", extra, best[initial]))
        best = with_inserts({role: min(options) for role, options in ways.items()})
    return best[""] >> width, (best[""] & letters).to_bytes(width // 8, "big").rstrip(b"\0").decode()


def apply_edits(edits: str, turns: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of every turn that remains or is inserted."""
    turns, last = iter(turns), ""
    for edit in edits:
        role, text = (None, "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = GIVEN_ROLES[FOLLOWERS[last][-1]]
        last = role[0]
        yield edit, role, text


def _ordered_turns(turns: DataFrame, conversations: DataFrame | None, columns: tuple[str, str, str, str]) -> DataFrame:
    """All turns of a conversation in one partition and in order, twice: first without texts.

    So a worker knows the edits before the texts pass by, and never holds a conversation's texts.
    """
    id_column, turn, role, text = columns
    rows = turns.select(F.col(id_column).alias("id"), F.col(turn).cast("long").alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    if conversations is not None:
        # A row without a role only names its conversation.
        rows = rows.unionByName(conversations.select(F.col(id_column).alias("id")).distinct(), allowMissingColumns=True)
    order = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    end = F.rtrim("text", F.lit(WHITE_SPACE))
    return (rows.repartition("id").withColumn("place", F.row_number().over(order))
            .withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
            .select("id", "second", "place", "turn", "role",
                    F.when(~F.col("second"), F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text").cast("binary"))).alias("same"),
                    F.when(~F.col("second"), F.right(end, F.lit(1))).alias("end"),
                    F.when(F.col("second"), F.col("text")).alias("text"))
            .sortWithinPartitions("id", "second", "place").drop("place"))


def _diagnose(rows: Iterable[tuple]) -> tuple[list[int], str]:
    """Counts of gaps, faults and costs, and the cheapest edits, from a conversation's rows without texts."""
    turns, seen, numbers = [], set(), []
    blank = duplicate = truncated = illegal = 0
    for _, _, number, role, same, end, _ in rows:
        if role is None:
            continue
        if number is not None and numbers[-1:] != [number]:
            numbers.append(number)
        initial, repeated, cut = role[:1], same in seen, end not in (".", "!", "?")
        seen.add(same)
        illegal += bool(turns) and turns[-1][0] + initial not in ("su", "ua", "au")
        blank += not end
        duplicate += bool(end) and repeated
        truncated += bool(end) and not repeated and cut
        turns.append((initial, not end or repeated, cut))
    gaps = numbers[-1] - numbers[0] + 1 - len(numbers) if numbers else 0
    cost, edits = cheapest_edits(turns)
    return [gaps, blank, duplicate, truncated, illegal, cost], edits


def _repaired(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Id, counts, edits and an iterator over the repaired turns of each conversation."""
    rows = (row for batch in batches for low, high in pieces(batch.column(6))
            for row in zip(*(c.to_pylist() for c in batch.slice(low, high - low).columns), strict=True))
    for key, conversation in groupby(rows, itemgetter(0)):
        halves = groupby(conversation, itemgetter(1))
        counts, edits = _diagnose(next(halves)[1])
        texts = ((role, text) for _, _, _, role, _, _, text in next(halves)[1] if role is not None)
        yield key, counts, edits, apply_edits(edits, texts)


def _map_conversations(turns: DataFrame, conversations: DataFrame | None, columns: tuple[str, str, str, str],
                       fields: str, output: Callable[[tuple], Iterable[tuple]]) -> DataFrame:
    """The rows that ``output`` makes of each repaired conversation, its id first."""
    schema = T.StructType([turns.schema[columns[0]], *T.StructType.fromDDL(fields)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(map(output, _repaired(batches)))
        while part := list(islice(rows, BATCH_ROWS)):
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*part, strict=True), arrow, strict=True)], schema=arrow)

    return _ordered_turns(turns, conversations, columns).mapInArrow(run, schema)


def repaired_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn",
                   role_column: str = "role", text_column: str = "text") -> DataFrame:
    """The turns of every conversation after its repair: ``place`` from 0, ``edit``, ``role`` and ``text``.

    Turns are taken by number, unnumbered ones first, then by role and text. A turn without
    anything but white space has to go, and so has one whose role and text stood earlier in
    the conversation. A null role or text is a space.
    """
    return _map_conversations(
        turns, None, (id_column, turn_column, role_column, text_column),
        "place long, edit string, role string, text string",
        lambda found: ((found[0], place, *turn) for place, turn in enumerate(found[3])))


def repair_report(turns: DataFrame, conversations: DataFrame | None = None, id_column: str = "conv_id",
                  turn_column: str = "turn", role_column: str = "role", text_column: str = "text") -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    ``gaps`` in the turn numbers; ``blank``, ``duplicate`` and ``truncated`` turns, each turn
    under its first fault; ``illegal`` successions of roles; the repair's ``cost`` and its edits
    (``audit``); and ``repaired_sha256`` of the repaired turns, a line ``role:text`` each.
    Conversations named in ``conversations`` that have no turn get zeros. Rows without an id form one conversation.
    """
    def report(found: tuple) -> Iterator[tuple]:
        key, counts, edits, kept = found
        digest = hashlib.sha256()
        for place, (_, role, text) in enumerate(kept):
            digest.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        yield key, *counts, edits, digest.hexdigest()

    return _map_conversations(
        turns, conversations, (id_column, turn_column, role_column, text_column),
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string", report)
