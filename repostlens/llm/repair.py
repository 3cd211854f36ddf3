"""Repair the structure of conversations: every one becomes an optional system turn, then user and assistant in turn.

The cheapest repair is found as a lightest derivation. An item says that a run of
turns has been edited so far and which role came last; each edit deduces a new item
from it. The weight of an item is (cost, audit), where the audit lists the edits. No
edit lowers a weight or swaps the order of two weights, so items can be finalised in
the order of their weights, and the search ends at the first complete conversation.
Long conversations are cut into blocks: an item then spans one block from one role to
another, and two neighbouring items deduce one that spans both.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Costs of the edits. Turns that end in the middle of a sentence cost more wherever they stay.
DELETE, REROLE, INSERT, STAYS_TRUNCATED = 4, 3, 3, 3
ROLES = {"u": "user", "a": "assistant"}
# What may follow the start, a system, a user and an assistant turn.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
BLOCK_TURNS = 64

SPACE = r"\x20\x09-\x0D"
OUTPUT_ROWS = 10_000

# A turn for the search: the first letter of its role, whether it must go, and whether it is truncated.
Turn = tuple[str, bool, bool]
Weight = tuple[int, str]


def lightest_edits(turns: list[Turn], start: str, goals: tuple[str, ...]) -> dict[str, Weight]:
    """The lightest (cost, audit) that edits ``turns`` into a valid run from role ``start`` to each role of ``goals``.

    With several goals all that can be reached are returned; with ``COMPLETE`` the first one found ends the search.
    """
    agenda: list[tuple[int, str, int, str]] = [(0, "", 0, start)]
    final: set[tuple[int, str]] = set()
    found: dict[str, Weight] = {}
    while agenda:
        cost, audit, at, last = heappop(agenda)
        if (at, last) in final:
            continue
        final.add((at, last))
        if at == len(turns) and last in goals:
            found[last] = cost, audit
            if goals is COMPLETE or len(found) == len(goals):
                break
        needed = NEXT[last][-1]
        heappush(agenda, (cost + INSERT, audit + "I", at, needed))
        if at < len(turns):
            initial, must_go, truncated = turns[at]
            heappush(agenda, (cost + DELETE, audit + "D", at + 1, last))
            if not must_go:
                cost += STAYS_TRUNCATED if truncated else 0
                heappush(agenda, (cost + REROLE, audit + "R", at + 1, needed))
                if initial and initial in NEXT[last]:
                    heappush(agenda, (cost, audit + "K", at + 1, initial))
    return found


def _joined(left: dict, right: dict) -> dict:
    """Items that span two neighbouring blocks, from the items of each."""
    spans: dict[tuple[str, str], Weight] = {}
    for (start, middle), (cost, audit) in left.items():
        for goal in NEXT:
            if (middle, goal) in right:
                more, rest = right[middle, goal]
                weight = cost + more, audit + rest
                spans[start, goal] = min(spans.get((start, goal), weight), weight)
    return spans


def repair(turns: list[Turn]) -> Weight:
    """Cost and audit of the cheapest repair; of equally cheap ones, the audit that sorts first."""
    if len(turns) <= BLOCK_TURNS:
        return min(lightest_edits(turns, "", COMPLETE).values())
    spans = [{(start, goal): weight for start in NEXT
              for goal, weight in lightest_edits(turns[at:at + BLOCK_TURNS], start, tuple(NEXT)).items()}
             for at in range(0, len(turns), BLOCK_TURNS)]
    while len(spans) > 1:
        spans = [_joined(*spans[n:n + 2]) if n + 1 < len(spans) else spans[n] for n in range(0, len(spans), 2)]
    return min(spans[0]["", goal] for goal in COMPLETE if ("", goal) in spans[0])


class _Conversation:
    """Faults of one conversation, gathered turn by turn."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.said = conv_id, [], set()
        self.numbers, self.first, self.last = 0, None, None
        self.blank = self.duplicate = self.truncated = self.illegal = 0

    def add(self, turn: int | None, initial: str, digest: bytes, blank: bool, truncated: bool) -> None:
        repeated = not blank and digest in self.said
        self.said.add(digest)
        truncated = truncated and not blank and not repeated
        self.blank, self.duplicate, self.truncated = self.blank + blank, self.duplicate + repeated, self.truncated + truncated
        if self.turns and self.turns[-1][0] + initial not in ("su", "ua", "au"):
            self.illegal += 1
        if turn is not None and turn != self.last:
            self.numbers, self.first, self.last = self.numbers + 1, turn if self.first is None else self.first, turn
        self.turns.append((initial, blank or repeated, truncated))

    def result(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return (self.conv_id, gaps, self.blank, self.duplicate, self.truncated, self.illegal, *repair(self.turns))


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Rows of sorted batches as tuples."""
    return chain.from_iterable(zip(*[column.to_pylist() for column in batch.columns]) for batch in batches)


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def packed() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)

    for row in rows:
        held.append(row)
        if len(held) == OUTPUT_ROWS:
            yield packed()
            held = []
    if held:
        yield packed()


def _ordered(turns: DataFrame) -> DataFrame:
    """Turns with non-null role and text, and ``place``, which settles ties of the turn number."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"),
                        F.md5(F.concat(role, F.lit("\n"), text)).alias("place"))


def find_repairs(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    Rows are read by turn, nulls first; ties are settled by a hash of role and text.
    Returns one row per conversation: ``conv_id``; ``gaps`` (missing turn numbers);
    ``blank``, ``duplicate`` (role and text seen earlier) and ``truncated`` turns, each
    turn counted by its first fault; ``illegal`` (neighbours whose roles don't take
    turns); ``cost``; and ``audit``, one letter per edit: Keep, Rerole, Delete, Insert.

    Null roles and texts count as empty. An empty table gives no rows. A conversation is
    one training example, so its turns meet in one task, but without their texts.
    """
    facts = _ordered(turns).select(
        "conv_id", "turn", "place", F.substring("role", 1, 1).alias("initial"),
        (~F.col("text").rlike(f"[^{SPACE}]")).alias("blank"),
        (~F.col("text").rlike(rf"[.!?][{SPACE}]*\z")).alias("truncated"))

    conv_type = turns.schema["conv_id"].dataType.simpleString()
    schema = (f"conv_id {conv_type}, gaps long, blank long, duplicate long, truncated long, illegal long, "
              "cost long, audit string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def results():
            current = None
            for conv_id, turn, place, initial, blank, truncated in _runs(batches):
                if current is None or conv_id != current.conv_id:
                    if current:
                        yield current.result()
                    current = _Conversation(conv_id)
                current.add(turn, initial, bytes.fromhex(place), blank, truncated)
            if current:
                yield current.result()
        return _batches(results(), arrow)

    arrow = _arrow_schema(schema)
    return (facts.repartition("conv_id").sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "place")
            .mapInArrow(run, schema))


def _arrow_schema(ddl: str) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    return to_arrow_schema(StructType.fromDDL(ddl))


def apply_repairs(turns: DataFrame, repairs: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id``, ``position`` (from 0), ``role``, ``text`` and ``edit`` of every turn.

    ``repairs`` is the result of ``find_repairs`` for the same ``turns``. Inserted turns have an
    empty text. The rows of a conversation come in order, in one partition. They are passed
    on as they are read, so a conversation of any length needs little memory.
    """
    audits = repairs.select("conv_id", F.lit(0).alias("kind"), F.lit(None).cast("long").alias("turn"),
                            F.lit("").alias("place"), F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _ordered(turns).select("conv_id", F.lit(1).alias("kind"), "turn", "place", "role", "text")
    schema = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, position long, role string, text string, edit string"
    arrow = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repaired():
            audit, at, position, last, left = "", 0, 0, "", 0
            for conv_id, kind, _, _, role, text in _runs(batches):
                if kind == 0:
                    audit, at, position, last, left = text, 0, 0, "", len(text) - text.count("I")
                    before = left == 0
                else:
                    left, before = left - 1, True
                while before and at < len(audit):
                    edit, at = audit[at], at + 1
                    if edit in "RI":
                        last = NEXT[last][-1]
                    elif edit == "K":
                        last = role[0]
                    if edit != "D":
                        yield (conv_id, position, role if edit == "K" else ROLES[last], "" if edit == "I" else text, edit)
                        position += 1
                    # Go on to the next row, but put in what follows the last one.
                    before = edit == "I" or left == 0
        return _batches(repaired(), arrow)

    return (audits.unionByName(rows).repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.col("turn").asc_nulls_first(), "place").mapInArrow(run, schema))


def digest_turns(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each repaired conversation, written as ``role:text`` lines: ``conv_id``, ``repaired_sha256``.

    ``repaired`` comes straight from ``apply_repairs``; conversations without turns give no row.
    """
    schema = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}, repaired_sha256 string"
    arrow = _arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def digests():
            current, digest = None, None
            for conv_id, position, role, text in _runs(batches):
                if position == 0:
                    if digest:
                        yield current, digest.hexdigest()
                    current, digest = conv_id, hashlib.sha256()
                digest.update(f"{chr(10) if position else ''}{role}:{text}".encode())
            if digest:
                yield current, digest.hexdigest()
        return _batches(digests(), arrow)

    return repaired.select("conv_id", "position", "role", "text").mapInArrow(run, schema)


def repair_report(turns: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text of every conversation."""
    from repostlens.session import cut_lineage

    repairs = cut_lineage(find_repairs(turns))
    digests = digest_turns(apply_repairs(turns, repairs)).withColumnRenamed("conv_id", "_conv_id")
    joined = repairs.join(digests, repairs["conv_id"].eqNullSafe(digests["_conv_id"]), "left").drop("_conv_id")
    return joined.withColumn("repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)))
