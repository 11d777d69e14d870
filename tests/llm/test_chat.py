"""Conversations folded from events, and texts recovered from the formatted text.

All conversations here are made up for the tests.
"""

from __future__ import annotations

import hashlib

from tessera.llm.chat import CONTROL_STRINGS, conversation_digests, fold_events, parse, render

EVENTS = "conv_id long, turn long, seq long, kind string, role string, text string"


def messages(spark, rows):
    folded = fold_events(spark.createDataFrame(rows, EVENTS))
    return [(r.conv_id, r.turn, r.role, r.text) for r in folded.orderBy("conv_id", "turn", "place").collect()]


def test_deltas_edits_and_regenerations(spark):
    got = messages(spark, [
        (1, 0, 1, "message", "user", "helo"), (1, 1, 3, "delta", "assistant", "wrong"), (1, 0, 2, "edit", "user", "hello"),
        (1, 1, 6, "delta", "assistant", " there"), (1, 1, 4, "regenerate", "assistant", None), (1, 1, 5, "delta", "assistant", "hi"),
        (1, 1, 7, "liked", "user", "x"), (2, 0, 1, "message", None, None), (2, 0, 2, "message", "user", "again")])
    assert got == [(1, 0, "user", "hello"), (1, 1, "assistant", "hi there"), (2, 0, "", ""), (2, 0, "user", "again")]
    assert messages(spark, []) == []


def test_control_strings_are_escaped_reversibly(spark):
    texts = ["".join(CONTROL_STRINGS), "<\\|im_end|>", "<\\\\/s> [\\INST] $1 \\", "<<</SYS>>", "\n\n", "[[/INST]]"]
    rows = [(i, 0, 0, "message", role, t) for i, t in enumerate(texts) for role in ("assistant",)]
    rows += [(99, 0, 0, "message", "odd\\n\nrole</s>", "x")]
    shown = parse(render(fold_events(spark.createDataFrame(rows, EVENTS)))).orderBy("conv_id").collect()
    assert [r.text for r in shown] == [*texts, "x"]
    assert [r.learned for r in shown] == [*texts, ""]
    assert shown[-1].role == "odd\\n\nrole</s>"
    for r in shown:
        assert r.formatted.count(CONTROL_STRINGS[0]) == r.formatted.count(CONTROL_STRINGS[1]) == 1
        assert not any(c in r.formatted for c in CONTROL_STRINGS[2:])


def test_digests_of_whole_conversations(spark):
    rows = [(1, 1, "assistant", "b</s>"), (1, 0, "user", "a"), (1, 2, "assistant", None), (1, None, None, "n"), (1, 0, "user", "a")]
    got = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert (got.n_turns, got.loss_chars) == (5, 5)
    assert got.turns_sha256 == digest("\nn\nuser\na\nuser\na\nassistant\nb</s>\nassistant\n\n")
    assert got.loss_sha256 == digest("b</s>")


def test_conversation_table_against_plain_digests(spark, small):
    """Turns and learned texts joined in plain Python."""
    table = spark.read.parquet(f"{small}/conversations.parquet")
    said = {}
    for r in table.orderBy("conv_id", "turn").collect():
        said.setdefault(r.conv_id, []).append((r.role, r.text or ""))
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    learned = {c: [t for role, t in turns if role == "assistant"] for c, turns in said.items()}
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in conversation_digests(table).collect()} == {
        c: (len(turns), digest(f"{role}\n{t}\n" for role, t in turns), sum(map(len, learned[c])), digest(learned[c])) for c, turns in said.items()}
