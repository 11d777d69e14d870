"""Chat training text rebuilt from a conversation event log.

A chat service logs what happens, not what a conversation finally says:
messages arrive as streamed pieces, are edited, or are generated again.  The
log is folded into final messages and rendered with a turn template.  Texts
may hold the template's own control strings; those are escaped so that a
reader recovers every text exactly.

Only DataFrame functions are used, so the whole job stays inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Control strings of this template and of other widespread chat templates.  They are
# matched as an opening character, any backslashes, and the rest.
CONTROL_STRINGS = ("<|im_start|>", "<|im_end|>", "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
START, END = CONTROL_STRINGS[0], CONTROL_STRINGS[1]
_MESSAGES = "array<struct<role:string,text:string>>"


def escape_controls(text: Column) -> Column:
    """Put one more backslash into every control string, so none is left as it is."""
    for opening, rests in _by_opening().items():
        text = F.regexp_replace(text, rf"{opening}(\\*)(?={rests})", rf"{opening}$1\\")
    return text


def unescape_controls(text: Column) -> Column:
    """The inverse of ``escape_controls``."""
    for opening, rests in _by_opening().items():
        text = F.regexp_replace(text, rf"{opening}\\(\\*)(?={rests})", rf"{opening}$1")
    return text


def _by_opening() -> dict[str, str]:
    """The rests of the control strings as a pattern, by their escaped opening character."""
    openings = dict.fromkeys(c[0] for c in CONTROL_STRINGS)
    return {f"\\{o}": "|".join(rf"\Q{c[1:]}\E" for c in CONTROL_STRINGS if c[0] == o) for o in openings}


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages of an event log: ``conv_id``, ``turn``, ``place``, ``role``, ``text``.

    ``events`` has ``conv_id``, ``turn``, ``seq`` (order of the log), ``kind``,
    ``role`` and ``text``:

    * ``message`` starts a message with its text;
    * ``delta`` adds text to the latest message of the turn, or starts one;
    * ``edit`` replaces the text of that message;
    * ``regenerate`` empties it, and the pieces that follow fill it again.

    A turn with several messages keeps them all; ``place`` numbers them.  NULL
    text or role counts as empty, events of unknown kinds are ignored, and
    events with equal ``seq`` are taken in order of kind, role and text.  The
    log is grouped by turn, not by conversation, so a very long conversation
    is folded in many tasks.
    """
    known = events.where(F.col("kind").isin("message", "delta", "edit", "regenerate")).select(
        "conv_id", "turn", F.struct("seq", "kind", F.coalesce("role", F.lit("")).alias("role"),
                                    F.coalesce("text", F.lit("")).alias("text")).alias("event"))

    def step(done: Column, event: Column) -> Column:
        last = F.element_at(done, -1)
        text = (F.when(event["kind"] == "delta", F.concat(last["text"], event["text"]))
                .when(event["kind"] == "edit", event["text"]).otherwise(""))
        new = F.struct(event["role"].alias("role"), event["text"].alias("text"))
        changed = F.struct(last["role"].alias("role"), text.alias("text"))
        return (F.when((event["kind"] == "message") | (F.size(done) == 0), F.concat(done, F.array(new)))
                .otherwise(F.concat(F.slice(done, 1, F.size(done) - 1), F.array(changed))))

    in_order = F.sort_array(F.collect_list("event"))
    folded = known.groupBy("conv_id", "turn").agg(F.aggregate(in_order, F.array().cast(_MESSAGES), step).alias("messages"))
    return folded.select("conv_id", "turn", F.posexplode("messages").alias("place", "message")).select(
        "conv_id", "turn", "place", "message.role", "message.text")


def render(messages: DataFrame) -> DataFrame:
    """Each message in the template, as ``formatted``, with the loss mask ``loss_from`` and ``loss_chars``.

    A conversation's training text is its messages' ``formatted`` in order of
    ``turn`` and ``place``.  The mask, in characters of ``formatted``, covers
    what an assistant says and nothing else; it is empty for other roles.
    """
    # A role ends at the line's end, so its own line breaks and backslashes are coded.
    role = F.replace(F.replace("role", F.lit("\\"), F.lit("\\s")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(START), escape_controls(role), F.lit("\n"))
    body = escape_controls(F.col("text"))
    learned = F.col("role") == "assistant"
    return messages.select(
        "conv_id", "turn", "place", F.concat(head, body, F.lit(END + "\n")).alias("formatted"),
        F.when(learned, F.length(head)).otherwise(0).alias("loss_from"),
        F.when(learned, F.length(body)).otherwise(0).alias("loss_chars"))


def parse(rendered: DataFrame) -> DataFrame:
    """Read ``role``, ``text`` and the unescaped text under the loss mask, ``learned``, back from ``render``'s rows."""
    part = lambda i: F.regexp_extract("formatted", rf"(?s)^\Q{START}\E([^\n]*)\n(.*)\Q{END}\E\n$", i)
    role = F.replace(F.replace(unescape_controls(part(1)), F.lit("\\n"), F.lit("\n")), F.lit("\\s"), F.lit("\\"))
    learned = F.substring("formatted", F.col("loss_from") + 1, F.col("loss_chars"))
    return rendered.select("*", role.alias("role"), unescape_controls(part(2)).alias("text"),
                           unescape_controls(learned).alias("learned"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations given as finished turns and describe what the formatted text holds.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; every
    row is a turn.  Per conversation: ``n_turns``; ``turns_sha256`` over role,
    line break, text and line break of every turn; ``loss_chars`` and
    ``loss_sha256`` of the text under the loss mask; ``formatted_chars``.  All
    of them are computed from the formatted text.
    """
    events = conversations.select("conv_id", "turn", F.col("turn").alias("seq"), F.lit("message").alias("kind"), "role", "text")
    read = parse(render(fold_events(events)))
    turn = F.struct("turn", "place", F.concat("role", F.lit("\n"), "text", F.lit("\n")).alias("said"), "learned")
    grouped = read.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"), F.sort_array(F.collect_list(turn)).alias("turns"),
        F.sum(F.length("learned")).cast("long").alias("loss_chars"),
        F.sum(F.length("formatted")).cast("long").alias("formatted_chars"))
    digest = lambda field: F.sha2(F.encode(F.array_join(F.col("turns")[field], ""), "UTF-8"), 256)
    return grouped.select("conv_id", "n_turns", digest("said").alias("turns_sha256"), "loss_chars",
                          digest("learned").alias("loss_sha256"), "formatted_chars")
