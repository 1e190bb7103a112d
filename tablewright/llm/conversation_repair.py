"""Repairs conversations so that roles alternate, with the cheapest edits.

A sound conversation has no turn, or an optional system turn and then pairs of user and assistant turns. Turns
can be kept (free), get another role (1), be deleted (2) or be inserted without text (5). Blank and repeated turns
must go; keeping a turn that breaks off costs 5 more. Iterative-deepening A* finds the edits: a depth-first search
tries them in the order of their letters, D, I, K, R, under a cost bound that grows until a path fits. So the first
path found is the cheapest, and of equally cheap ones that whose letters sort first. States that failed are
remembered with the budget they had.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import stored

START, SYSTEM, USER, ASSISTANT, END = range(5)
AFTER = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
NAMES = {USER: "user", ASSISTANT: "assistant"}
PAIRS = {"su", "ua", "au"}
SEARCHED = 64  # turns searched at once; longer conversations keep the best path into each state between searches
REPORT = "blank long, duplicate long, truncated long, illegal long, cost long, audit string"


class Search:
    """The search over some consecutive turns. ``roles`` has their initials (- for other roles), ``faults`` a letter
    per turn: b blank, d duplicate, t truncated, or a full stop. ``goal`` is the state to reach; END stands for the end
    of the conversation."""

    def __init__(self, roles: str, faults: str, goal: int):
        self.roles, self.faults, self.goal = roles, faults, goal
        self.failed: dict[tuple[int, int], int] = {}
        self.least = [0] * (len(roles) + 2)  # a lower bound of what the turns from here on cost
        for i in reversed(range(len(roles))):
            alone = 2 if faults[i] != "." else int(roles[i] == "-")
            pair = roles[i : i + 2]
            clash = len(pair) == 2 and faults[i : i + 2] == ".." and "-" not in pair and pair not in PAIRS
            self.least[i] = max(alone + self.least[i + 1], clash + self.least[i + 2])

    def edits(self, i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        """Letter, cost, next turn and next state of each edit, in the order of the letters."""
        here = i < len(self.roles)
        if here:
            yield "D", 2, i + 1, state
        if here or self.goal == END:  # between two searches, insertions belong to the later one
            yield "I", 5, i, NEXT[state]
        if here and self.faults[i] in ".t":
            more = 5 * (self.faults[i] == "t")
            if (state, self.roles[i]) in AFTER:
                yield "K", more, i + 1, AFTER[state, self.roles[i]]
            yield "R", 1 + more, i + 1, NEXT[state]

    def walk(self, i: int, state: int, budget: int) -> str | None:
        if i == len(self.roles) and (state == self.goal or self.goal == END and state in (START, ASSISTANT)):
            return ""
        if budget < self.least[i] or self.failed.get((i, state), -1) >= budget:
            return None
        for letter, cost, at, to in self.edits(i, state):
            rest = self.walk(at, to, budget - cost) if cost <= budget else None
            if rest is not None:
                return letter + rest
        self.failed[i, state] = budget
        return None


@lru_cache(maxsize=1 << 16)
def cheapest(roles: str, faults: str, state: int, goal: int) -> tuple[int, str] | None:
    """Cost and letters of the best path from ``state`` to ``goal``, or None if there is none."""
    if goal == START and state != START or goal == SYSTEM and state != SYSTEM and (state != START or "s" not in roles):
        return None
    search = Search(roles, faults, goal)
    highest = 8 * len(roles) + 10  # deleting all turns and inserting a pair is never dearer
    for bound in range(search.least[0], highest + 1):
        letters = search.walk(0, state, bound)
        if letters is not None:
            return bound, letters
    return None


def plan_edits(roles: str, faults: str) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a whole conversation sound."""
    paths = [(0, START, None)]  # cost, state and (earlier steps, letters), in the order of all their letters
    for first in range(0, max(1, len(roles)), SEARCHED):
        part = slice(first, first + SEARCHED)
        goals = (END,) if first + SEARCHED >= len(roles) else (START, SYSTEM, USER, ASSISTANT)
        best = {}
        for place, (cost, state, steps) in enumerate(paths):
            for goal in goals:
                found = cheapest(roles[part], faults[part], state, goal)
                if found:
                    option = (cost + found[0], place, found[1], steps)
                    best[goal] = min(best.get(goal, option), option, key=lambda x: x[:3])
        ordered = sorted(best.items(), key=lambda item: item[1][1:3])
        paths = [(cost, goal, (steps, letters)) for goal, (cost, _, letters, steps) in ordered]
    cost, _, steps = paths[0]
    parts = []
    while steps:
        steps, letters = steps
        parts.append(letters)
    return cost, "".join(reversed(parts))


def edited_roles(roles: str, audit: str) -> Iterator[tuple[int | None, str, str | None]]:
    """For each edit the number of its turn (None if inserted), its letter, and the role it gives (None if kept)."""
    state, i = START, 0
    for letter in audit:
        role = None
        if letter == "K":
            state = AFTER[state, roles[i]]
        elif letter in "RI":
            state = NEXT[state]
            role = NAMES[state]
        yield None if letter == "I" else i, letter, role
        i += letter != "I"


def ordered_turns(turns: DataFrame) -> DataFrame:
    """All turns with ``at``, a number that grows along each conversation and has no gap within 4,096 aligned numbers."""
    text = F.coalesce("text", F.lit(" "))
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), text.alias("text"))
    # Cut by the beginning of the text, so that Spark's samples of the range stay small.
    dealt = rows.repartitionByRange("conv_id", "turn", "role", F.substring("text", 1, 32))
    order = ["conv_id", "turn", "role", "text"]
    return stored(dealt.sortWithinPartitions(*order).withColumn("at", F.monotonically_increasing_id()), "turns")


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Judge and repair the conversations in ``turns`` (conv_id, turn, role, text).

    Returns a report and the repaired turns. The report has one row per conversation: conv_id, gaps (missing turn
    numbers), blank, duplicate and truncated turns by their first fault, illegal neighbours, cost and audit (the
    letters of the edits). The repaired turns are conv_id, place (their order), edit, role and text.

    Turns are taken by number, those without one first; turns of one number go by role and text. A null role or text
    counts as one space, a null conv_id is a conversation of its own, and repeated rows are repeated turns. More
    columns are ignored. An empty table gives two empty results.

    Turns are ordered by range, so a very long conversation is spread over tasks. Only two letters per turn come
    together for the search.
    """
    ordered = ordered_turns(turns)
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    initial = F.substring("role", 1, 1)
    fresh = ordered.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("fresh"))
    facts = ordered.select("conv_id", "at", last.alias("last"), F.when(initial.isin("s", "u", "a"), initial).otherwise("-").alias("initial"))
    fault = F.when(F.col("last") == "", "b").when(F.col("fresh").isNull(), "d").when(~F.col("last").isin(".", "!", "?"), "t").otherwise(".")
    facts = facts.join(fresh, "at", "left").select("conv_id", "at", "initial", fault.alias("fault"))

    letters = lambda column: F.array_join(F.transform("rows", lambda x: x[column]), "")
    pieces = facts.groupBy("conv_id", F.shiftright("at", 12)).agg(F.array_sort(F.collect_list(F.struct("at", "initial", "fault"))).alias("rows"))
    pieces = pieces.select("conv_id", F.struct(F.col("rows")[0]["at"].alias("at"), F.size("rows").alias("n"), letters("initial").alias("roles"), letters("fault").alias("faults")).alias("piece"))
    whole = pieces.groupBy("conv_id").agg(F.array_sort(F.collect_list("piece")).alias("rows"))
    whole = whole.select("conv_id", letters("roles").alias("roles"), letters("faults").alias("faults"), F.transform("rows", lambda x: F.struct(x["at"], x["n"])).alias("runs"))

    @F.pandas_udf(REPORT)
    def judged(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
        rows = []
        for r, f in zip(roles, faults):
            illegal = sum(r[i : i + 2] not in PAIRS for i in range(len(r) - 1))
            rows.append((f.count("b"), f.count("d"), f.count("t"), illegal, *plan_edits(r, f)))
        return pd.DataFrame(rows, columns=["blank", "duplicate", "truncated", "illegal", "cost", "audit"])

    found = stored(whole.withColumn("found", judged("roles", "faults")), "edits")
    numbers = ordered.select("conv_id", "turn").distinct().groupBy(F.col("conv_id").alias("id")).agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).cast("long").alias("gaps"))
    report = found.join(numbers, found["conv_id"].eqNullSafe(numbers["id"])).select("conv_id", "gaps", "found.*")
    return report, repaired_turns(ordered, found)


def repaired_turns(ordered: DataFrame, found: DataFrame) -> DataFrame:
    """Apply the letters found to the turns. Each edit is joined to its own turn by number."""
    kind = found.schema["conv_id"].dataType.simpleString()

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for conv_id, roles, runs, audit in zip(batch["conv_id"], batch["roles"], batch["runs"], batch["audit"]):
                numbers = (run["at"] + i for run in runs.as_py() for i in range(run["n"]))
                rows = []
                for place, (i, letter, role) in enumerate(edited_roles(roles.as_py(), audit.as_py())):
                    at = None if i is None else next(numbers)
                    if letter != "D":
                        rows.append((place, at, letter, role))
                    if len(rows) == 10_000:
                        yield as_batch(conv_id, rows)
                        rows = []
                if rows:
                    yield as_batch(conv_id, rows)

    def as_batch(conv_id: pa.Scalar, rows: list[tuple]) -> pa.RecordBatch:
        types = (pa.int64(), pa.int64(), pa.string(), pa.string())
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)]
        return pa.record_batch([pa.repeat(conv_id, len(rows)), *columns], ["conv_id", "place", "number", "edit", "new_role"])

    edits = found.select("conv_id", "roles", "runs", "found.audit").mapInArrow(spread, f"conv_id {kind}, place long, number long, edit string, new_role string")
    texts = ordered.select("at", "role", "text")
    kept = edits.where("number is not null").join(texts, F.col("number") == F.col("at"))
    inserted = edits.where("number is null").select("conv_id", "place", "edit", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return kept.select("conv_id", "place", "edit", F.coalesce("new_role", "role").alias("role"), "text").union(inserted)


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's lines ``role:text`` in order, as conv_id and sha256.

    Lines are hashed as they pass by in order, so a task holds one batch of turns, however long a conversation is.
    """
    kind = repaired.schema["conv_id"].dataType.simpleString()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = running = None

        def done() -> pa.RecordBatch:
            return pa.record_batch([pa.array([current], type_of), pa.array([running.hexdigest()])], ["conv_id", "sha256"])

        for batch in batches:
            type_of = batch["conv_id"].type
            for conv_id, line in zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist()):
                if running is not None and conv_id == current:
                    running.update(b"\n")
                else:
                    if running is not None:
                        yield done()
                    current, running = conv_id, hashlib.sha256()
                running.update(line.encode())
        if running is not None:
            yield done()

    lines = repaired.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    return lines.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(digest, f"conv_id {kind}, sha256 string")
