"""Conversation repair against a plain shortest-path search. All turns are made up for the tests."""

import hashlib
import heapq
import random

import pytest

from tablewright.llm import conversation_repair
from tablewright.llm.conversation_repair import conversation_digests, plan_edits, repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, at int, fresh string"
AFTER = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
NEXT = {0: 2, 1: 2, 2: 3, 3: 2}


def brute_force(roles, faults):
    """The least (cost, letters) over all edits, by Dijkstra's algorithm."""
    heap, seen = [(0, "", 0, 0)], set()
    while True:
        cost, letters, i, state = heapq.heappop(heap)
        if i == len(roles) and state in (0, 3):
            return cost, letters
        if (i, state) in seen:
            continue
        seen.add((i, state))
        heapq.heappush(heap, (cost + 5, letters + "I", i, NEXT[state]))
        if i < len(roles):
            heapq.heappush(heap, (cost + 2, letters + "D", i + 1, state))
            if faults[i] in ".t":
                more = 5 * (faults[i] == "t")
                heapq.heappush(heap, (cost + more + 1, letters + "R", i + 1, NEXT[state]))
                if (state, roles[i]) in AFTER:
                    heapq.heappush(heap, (cost + more, letters + "K", i + 1, AFTER[state, roles[i]]))


@pytest.mark.parametrize("searched", [3, 64])
def test_cheapest_edits(monkeypatch, searched):
    monkeypatch.setattr(conversation_repair, "SEARCHED", searched)
    rng = random.Random(searched)
    for _ in range(600):
        n = rng.randrange(14)
        roles = "".join(rng.choice("suauaua-") for _ in range(n))
        faults = "".join(rng.choice("....tbd") for _ in range(n))
        assert plan_edits(roles, faults) == brute_force(roles, faults), (roles, faults)


def test_long_conversation_takes_time_in_proportion():
    cost, letters = plan_edits("uua" * 20_000, "." * 60_000)
    assert len(letters.replace("I", "")) == 60_000 and cost == 30_000  # every other turn has the wrong role


def test_report_and_repaired_turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "user", " \t\v"), (1, 4, "assistant", "Hi!"),
        (2, None, "user", "No number."), (2, 3, "assistant", "cut off"), (2, 5, "user", "No number."), (2, 5, "assistant", "Done. "),
        (3, 0, None, "who?"), (3, 1, "assistant", None),
        (None, 7, "user", "A."), (None, 7, "assistant", "B."),
        (4, 0, "user", ""), (4, 0, "user", ""),
    ]
    report, repaired = repair_conversations(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(3))
    found = {r["conv_id"]: tuple(r)[1:] for r in report.collect()}
    assert found == {
        1: (1, 1, 0, 0, 1, 2, "KKDK"),
        2: (1, 0, 1, 1, 1, 4, "KDKD"),
        3: (0, 1, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 2, "RR"),
        4: (0, 2, 0, 0, 1, 4, "DD"),
    }
    lines = {}
    for r in repaired.orderBy("conv_id", "place").collect():
        lines.setdefault(r["conv_id"], []).append(f"{r['role']}:{r['text']}")
    assert lines[1] == ["system:Be kind.", "user:Hello?", "assistant:Hi!"]
    digests = {r["conv_id"]: r["sha256"] for r in conversation_digests(repaired).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in lines.items()}


def test_repeated_rows_across_partitions(spark):
    rows = [(9, i, ("user", "assistant")[i % 2], f"turn {i % 700}.") for i in range(2000)]
    report, repaired = repair_conversations(spark.createDataFrame([(*r, 0, "x") for r in rows], SCHEMA).repartition(7))
    row = report.first()
    assert (row["duplicate"], row["illegal"], row["cost"]) == (1300, 0, 2600)
    assert repaired.count() == 700


def test_empty_table(spark):
    report, repaired = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == repaired.count() == conversation_digests(repaired).count() == 0
