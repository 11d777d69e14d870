"""Conversation repair against a plain shortest-path search and hand-worked conversations."""

from __future__ import annotations

import hashlib
import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tessera.llm.edit_blocks import CUT_OFF, KINDS, MUST_GO, edit_tables
from tessera.llm.turn_repair import repair_conversations, repair_digests

MESSAGES = "conv_id long, turn long, role string, text string, kind string"


def cheapest_edits(kinds: list[int]) -> tuple[int, str]:
    """Dijkstra's search over (cost, edits), one edit at a time."""
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, edits, used, last = heapq.heappop(heap)
        if (used, last) in seen:
            continue
        seen.add((used, last))
        if used == len(kinds) and last in ("", "a"):
            return cost, edits
        legal = [r for r in "ua" if r in follows[last]]
        steps = [(2, "I", used, r) for r in legal]
        if used < len(kinds):
            steps.append((3, "D", used + 1, last))
            if kinds[used] != MUST_GO:
                cut_off, role = divmod(kinds[used], CUT_OFF)
                steps += [(2 + cut_off, "R", used + 1, r) for r in legal]
                if "xsua"[role] in follows[last]:
                    steps.append((cut_off, "K", used + 1, "xsua"[role]))
        for more, edit, now, role in steps:
            heapq.heappush(heap, (cost + more, edits + edit, now, role))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.integers(0, KINDS - 1), max_size=14))
def test_tables_find_the_cheapest_first_edits(kinds):
    assert edit_tables().repair(np.array(kinds, int)) == cheapest_edits(kinds)


def test_long_conversation():
    cost, edits = edit_tables().repair(np.tile([2, 3], 50_000))
    assert (cost, edits) == (0, "K" * 100_000)


# Chat turns made up for this test.
SAID = [
    (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
    (2, 0, "user", "One."), (2, 0, "user", "One."), (2, 3, "assistant", "cut"), (2, 4, "assistant", " \n"),
    (3, None, "user", "No number."), (3, None, None, None),
    (4, 7, "assistant", "Only an answer!"),
]


def test_hand_worked_conversations(spark):
    rows = [(*r, "clashing") for r in SAID]
    found = {r["conv_id"]: r for r in repair_conversations(spark.createDataFrame(rows, MESSAGES)).collect()}
    assert found[1]["audit"] == "KKK" and found[1]["cost"] == 0
    two = found[2]
    assert (two["gaps"], two["blank"], two["duplicate"], two["truncated"], two["illegal"]) == (2, 1, 1, 1, 2)
    assert (two["cost"], two["audit"]) == (7, "KDKD")
    assert [tuple(m) for m in two["messages"]] == [("user", "One."), ("assistant", "cut")]
    # Deleting both turns costs 6; an answer put in after the deletion costs 5.
    assert (found[3]["gaps"], found[3]["blank"], found[3]["cost"]) == (0, 1, 5)
    assert sorted(found[3]["audit"]) == ["D", "I", "K"]
    assert found[4]["cost"] == 2 and [tuple(m) for m in found[4]["messages"]] == [("user", ""), ("assistant", "Only an answer!")]


def test_lost_conversation_and_empty_table(spark):
    all_rows = spark.createDataFrame([(*r, "clashing") for r in SAID], MESSAGES)
    digests = {r["conv_id"]: r for r in repair_digests(all_rows.where("conv_id != 4"), all_rows).collect()}
    assert set(digests) == {1, 2, 3, 4}
    assert digests[4]["audit"] == "" and digests[4]["cost"] == 0
    assert digests[4]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    said = "system:Be kind.\nuser:Hello?\nassistant:Hi."
    assert digests[1]["repaired_sha256"] == hashlib.sha256(said.encode()).hexdigest()
    assert repair_conversations(all_rows.limit(0)).count() == 0
