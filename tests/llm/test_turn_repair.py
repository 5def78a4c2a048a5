"""Repaired conversations against all edit sequences tried one by one."""

from __future__ import annotations

import itertools
import random
import re

from blotter.llm.turn_repair import lightest_repair, repair_turns

SCHEMA = "conv long, turn long, role string, text string"


def cheapest(pattern: str) -> tuple[int, str]:
    """The least (cost, edits) of all sequences with up to one insertion before and after each message."""
    insertions, found = [(0, "", ""), (5, "I", "u"), (5, "I", "a")], []
    choices = []
    for letter in pattern:
        extra = 5 if letter.isupper() else 0
        treat = [(2, "D", "")] + ([] if letter == "x" else [(1 + extra, "R", "u"), (1 + extra, "R", "a")])
        choices += [insertions, treat + ([] if letter in "xoO" else [(extra, "K", letter.lower())])]
    for steps in itertools.product(*choices, insertions):
        if re.fullmatch("(s?(ua)+)?", "".join(s[2] for s in steps)):
            found.append((sum(s[0] for s in steps), "".join(s[1] for s in steps)))
    return min(found)


def test_no_other_edits_are_cheaper():
    letters = random.Random(3)
    for length in range(5):
        for _ in range(25):
            pattern = "".join(letters.choice("suaoxSUAO") for _ in range(length))
            assert lightest_repair(pattern)[:2] == cheapest(pattern), pattern


def test_long_conversations_take_time_in_proportion():
    cost, audit, roles = lightest_repair("ua" * 50_000 + "u")
    assert (cost, len(audit), roles[-1]) == (2, 100_001, "-")


def test_faults_and_repairs(spark):
    # Made up for the test: short chats with the faults that the repair knows.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "Because."),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, 3, "user", "So."), (2, 4, "assistant", "cut off"),
        (3, None, None, None), (3, 5, "tool", " \t\n"),
        (None, 1, "user", "Who?"), (None, 2, "assistant", "I!"),
    ]
    report, messages = repair_turns(spark.createDataFrame(rows, SCHEMA))
    got = {r["conv"]: tuple(r)[1:] for r in report.collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 0, 1, 1, 2, 5, "KDRD"),
        3: (0, 2, 0, 0, 1, 4, "DD"),
        None: (0, 0, 0, 0, 0, 0, "KK"),
    }
    kept = [tuple(r)[2:] for r in messages.where("conv = 2").orderBy("place").collect()]
    assert kept == [("user", "Hi.", "K"), ("assistant", "So.", "R")]
    assert messages.where("conv = 3").count() == 0 and messages.where("conv is null").count() == 2


def test_an_inserted_message_is_empty(spark):
    rows = [(1, 1, "user", "One?"), (1, 2, "assistant", "One."), (1, 3, "assistant", "cut"), (1, 4, "user", "x" * 200_000 + ".")]
    report, messages = repair_turns(spark.createDataFrame(rows, SCHEMA))
    assert report.collect()[0]["cost"] == 4
    assert [r["role"] for r in messages.orderBy("place").collect()] == ["user", "assistant"]


def test_no_conversations(spark):
    report, messages = repair_turns(spark.createDataFrame([], SCHEMA))
    assert report.collect() == [] and messages.collect() == []
