"""Repair the order of turns in damaged conversations at the least cost.

A well-formed conversation has a system message or none, then user and assistant in turns, or is empty. Each
message is kept, given another role or deleted, and empty messages may be inserted. The cheapest sequence of edits
is the lightest derivation of a goal item from deductions over a weighted hypergraph: an item says that the first i
messages are repaired and what role came last; a deduction joins an item with the edits of the next message.
Items leave an agenda by weight, and the first derivation of the goal is the answer.

Edits depend on roles and faults alone, one letter a message. So texts stay where they are, and conversations that
look alike are solved once.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from blotter.llm.storage import settle

#: Roles that may follow, by the initial of the last one; "" stands for the start.
FOLLOWING = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5
UNFINISHED = 5  # on top of keeping or re-roling a truncated message
ROLES = {"u": "user", "a": "assistant"}
#: A solved pattern: its cheapest edits, the role after each, and the message that each treats (that before it, for insertions).
SOLVED = pa.schema({
    "pattern": pa.string(), "cost": pa.int64(), "audit": pa.string(),
    "edits": pa.list_(pa.string()), "roles": pa.list_(pa.string()), "treated": pa.list_(pa.int32()),
})
SPACE = " \t\n\x0b\x0c\r"


def _insertions(last: str) -> list[tuple[str, str]]:
    """(role that comes last, roles of the inserted messages) for each useful row of insertions."""
    found, roles = [(last, "")], ""
    while len(roles) < 2:
        roles += next(r for r in FOLLOWING[last] if r in ROLES)
        last = roles[-1]
        found.append((last, roles))
    return found


INSERTIONS = {last: _insertions(last) for last in FOLLOWING}


def _edits(letter: str, last: str) -> Iterator[tuple[int, str, str]]:
    """(cost, edit, role that then comes last) of each way to treat a message."""
    yield DELETE, "D", last
    if letter == "x":
        return
    extra = UNFINISHED if letter.isupper() else 0
    for role in FOLLOWING[last]:
        if role == letter.lower():
            yield KEEP + extra, "K", role
        if role in ROLES:
            yield REROLE + extra, "R", role


def lightest_repair(pattern: str) -> tuple[int, str, str]:
    """(cost, edits, roles) of the cheapest repair; of equally cheap ones, that whose edits are least in ASCII order.

    pattern has one letter a message: the initial of its role (o: any role but system, user and assistant), a
    capital if its text is truncated, or x if it must go. edits has one letter a step (Keep, Rerole, Delete, Insert)
    and roles the initial of the role that each step leaves, - for a deletion.

    An item weighs (cost, edits). Both only grow along a deduction, and a deduction keeps the order of what it starts from,
    so an item is final once it leaves the agenda. Edit sequences are never compared whole: final items of
    one length are kept in order, and two that build on them compare by that place and their last step. This takes
    time and memory in proportion to the conversation.
    """
    end = len(pattern) + 1
    ranked = [[""]] + [[] for _ in pattern]  # by length, the last roles of final items, in order of their edits
    best = {(0, ""): (0, None, "", "")}  # (cost, item before, edits, roles) by item
    agenda, final = [(0, 0, "")], set()

    def place(item: tuple) -> tuple[int, str]:
        _, before, edits, _ = best[item]
        return (ranked[before[0]].index(before[1]) if before else 0), edits

    def offer(item: tuple, cost: int, before: tuple, edits: str, roles: str) -> None:
        known = best.get(item)
        if known is None or (cost, ranked[before[0]].index(before[1]), edits) < (known[0], *place(item)):
            best[item] = cost, before, edits, roles
            heapq.heappush(agenda, (cost, *item))

    while True:
        cost, length, last = heapq.heappop(agenda)
        item = length, last
        if item in final:
            continue
        final.add(item)
        if length == end:
            break
        if length:
            own = place(item)
            ranked[length].insert(sum(place((length, other)) < own for other in ranked[length]), last)
        for reached, added in INSERTIONS[last]:
            spent, edits = cost + INSERT * len(added), "I" * len(added)
            if length == len(pattern):
                if reached in COMPLETE:
                    offer((end, ""), spent, item, edits, added)
                continue
            for price, edit, role in _edits(pattern[length], reached):
                offer((length + 1, role), spent + price, item, edits + edit, added + ("-" if edit == "D" else role))
    steps = []
    while item is not None:
        steps.append(best[item])
        item = best[item][1]
    return cost, "".join(s[2] for s in reversed(steps)), "".join(s[3] for s in reversed(steps))


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pattern in batch.column(0).to_pylist():
            cost, audit, roles = lightest_repair(pattern)
            treated = np.cumsum(np.frombuffer(audit.encode(), np.uint8) != ord("I")) - 1
            row = {"pattern": pattern, "cost": cost, "audit": audit, "edits": list(audit), "roles": list(roles), "treated": treated}
            yield pa.RecordBatch.from_pylist([row], SOLVED)


def initial(role: Column) -> Column:
    first = F.substring(role, 1, 1)
    return F.when(first.isin("s", "u", "a"), first).otherwise(F.lit("o"))


def diagnose(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(messages, marks) of (conv, turn, role, text): both have a row for each message and `at`, which numbers them in order.

    Messages go by turn, null first; those of one turn by role and text. In marks, fault is blank (no text but white space),
    duplicate (an earlier message of the conversation has its role and text), truncated (no full stop, question or exclamation
    mark at the end) or null. Null roles and texts count as empty, and messages without a conversation as one.
    """
    rows = turns.select(F.struct("conv").alias("conv"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
    rows = settle(ordered.withColumn("at", F.monotonically_increasing_id()))
    first = rows.groupBy("conv", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    end = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    marks = rows.select("conv", "at", "turn", initial(F.col("role")).alias("initial"), end.alias("end")).join(first, "at", "left")
    fault = F.when(F.col("end") == "", "blank").when(F.col("new").isNull(), "duplicate").when(~F.col("end").isin(".", "!", "?"), "truncated")
    return rows, marks.select("conv", "at", "turn", "initial", fault.alias("fault"))


def repair_turns(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(report, messages): what was wrong with each conversation of (conv, turn, role, text), and its repaired messages.

    report has conv, gaps (turns missing between the first and the last), the numbers of blank, duplicate and truncated
    messages, illegal (neighbours that may not follow each other), cost and audit (the edits' initials in order). messages has
    conv, place, role, text and edit; inserted messages are empty. Each audit is one text, so a conversation takes
    some hundred bytes of memory a message in one task; its texts are never brought together.
    """
    rows, marks = diagnose(turns)
    letter = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    marks = marks.groupBy("conv").agg(
        F.sort_array(F.collect_list(F.struct("at", "turn", "initial", letter.alias("letter")))).alias("marks"),
        *[F.count_if(F.col("fault") == name).alias(name) for name in ("blank", "duplicate", "truncated")],
        (F.max("turn") - F.min("turn") + 1).alias("span"),
    )
    legal = F.regexp_count(F.array_join("marks.initial", ""), F.lit("(?=su|ua|au)"))
    conversations = settle(marks.select(
        "conv",
        F.coalesce(F.col("span") - F.size(F.array_distinct(F.array_compact("marks.turn"))), F.lit(0)).cast("long").alias("gaps"),
        "blank", "duplicate", "truncated",
        (F.size("marks") - 1 - legal).cast("long").alias("illegal"),
        F.array_join("marks.letter", "").alias("pattern"),
        F.col("marks.at").alias("at"),
    ))
    repairs = settle(conversations.join(conversations.select("pattern").distinct().mapInArrow(_solve, from_arrow_schema(SOLVED)), "pattern"))
    report = repairs.select("conv.conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    treated = F.transform("treated", lambda row: F.get("at", row))
    steps = repairs.select("conv", F.arrays_zip(F.col("edits").alias("edit"), F.col("roles").alias("new"), treated.alias("at")).alias("steps"))
    steps = steps.select("conv", F.posexplode("steps").alias("place", "step")).select("conv", "place", "step.*").where("edit != 'D'")
    kept = steps.where("edit != 'I'").join(rows.select("at", "role", "text"), "at").drop("at")
    added = steps.where("edit = 'I'").select("conv", "place", "edit", "new", F.lit("").alias("role"), F.lit("").alias("text"))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.col("new") == "u", ROLES["u"]).otherwise(ROLES["a"])
    return report, kept.unionByName(added).select("conv.conv", "place", role.alias("role"), "text", "edit")
