import hashlib
import random
import re
from itertools import product

from pyspark.sql import functions as F

from repostlens.llm.repair import BLOCK_TURNS, apply_repairs, digest_turns, find_repairs, lightest_edits, repair, repair_report

VALID = re.compile(r"(s?(ua)+)?\Z")


def every_repair(turns, inserts):
    """All edits of a few turns with up to ``inserts`` new ones, as (cost, audit)."""
    def options(turn):
        initial, must_go, truncated = turn
        yield 4, "D", ""
        if not must_go:
            extra = 3 if truncated else 0
            yield extra, "K", initial or "-"
            for role in "ua":
                yield 3 + extra, "R", role

    new = [()] + [tuple((3, "I", role) for role in roles) for n in range(1, inserts + 1) for roles in product("ua", repeat=n)]
    for edits in product(*[options(turn) for turn in turns]):
        for gaps in product(new, repeat=len(turns) + 1):
            if sum(map(len, gaps)) <= inserts:
                steps = [*gaps[0]]
                for edit, gap in zip(edits, gaps[1:]):
                    steps += [edit, *gap]
                if VALID.match("".join(step[2] for step in steps)):
                    yield sum(step[0] for step in steps), "".join(step[1] for step in steps)


def test_search_equals_trying_every_edit():
    rng = random.Random(8)
    for _ in range(60):
        turns = [(rng.choice(["s", "u", "a", "x", ""]), rng.random() < 0.2, rng.random() < 0.2) for _ in range(rng.randint(0, 3))]
        assert repair(turns) == min(every_repair(turns, 3)), turns


def test_blocks_lead_to_the_same_repair():
    rng = random.Random(9)
    for n in (BLOCK_TURNS + 1, 3 * BLOCK_TURNS, 5 * BLOCK_TURNS + 7):
        turns = [(rng.choice("suaau"), rng.random() < 0.2, rng.random() < 0.2) for _ in range(n)]
        assert repair(turns) == min(lightest_edits(turns, "", ("", "a")).values())


def table(spark, rows):
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")


# Made up for the test: conversations with every fault.
ROWS = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Yes."),
    (2, 0, "user", "Hello?"), (2, 0, "user", "Hello?"), (2, 4, "assistant", "I was about"), (2, 5, "assistant", " \n"),
    (3, 2, "assistant", "Alone."), (4, 1, "user", None), (5, None, None, None), (5, 3, "user", "So?"), (None, 1, "user", "Who?"),
]


def test_faults_and_repaired_turns(spark):
    turns = table(spark, ROWS).withColumn("cost", F.lit("x"))
    found = {r.conv_id: tuple(r)[1:] for r in find_repairs(turns).collect()}
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (3, 1, 1, 1, 2, 11, "KDKD"),
        3: (0, 0, 0, 0, 0, 3, "IK"),
        4: (0, 1, 0, 0, 0, 4, "D"),
        5: (0, 1, 0, 0, 1, 7, "DKI"),
        None: (0, 0, 0, 0, 0, 3, "KI"),
    }
    repaired = {}
    for r in apply_repairs(turns, find_repairs(turns)).orderBy("conv_id", "position").collect():
        repaired.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert repaired == {
        1: ["system:Be kind.", "user:Hello?", "assistant:Yes."], 2: ["user:Hello?", "assistant:I was about"],
        3: ["user:", "assistant:Alone."], 5: ["user:So?", "assistant:"], None: ["user:Who?", "assistant:"]}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(turns).collect()}
    assert digests == {c: hashlib.sha256("\n".join(repaired.get(c, [])).encode()).hexdigest() for c in found}


def test_very_long_conversation_and_text(spark):
    rows = [(1, n, ("user", "assistant")[n % 2], f"{n}.") for n in range(5000)] + [(2, 0, "user", "word " * 300_000 + "end.")]
    found = {r.conv_id: (r.cost, len(r.audit)) for r in repair_report(table(spark, rows)).collect()}
    assert found == {1: (0, 5000), 2: (3, 2)}


def test_empty_table(spark):
    turns = table(spark, [])
    assert find_repairs(turns).count() == 0
    assert digest_turns(apply_repairs(turns, find_repairs(turns))).count() == 0
