r"""Chat conversations rebuilt from their event log and written in a training template.

A log holds what a chat client sent: new messages, streamed pieces of text, edits, and answers
generated anew. Events are ordered by sequence number in each message and folded into its final
text: an edit or a new generation discards what came before, streamed text is appended.

A turn is written as ``### role: text</turn>`` and a line break. A backslash breaks up these control
strings where they occur inside a text, so the written form can always be read back. The loss mask
is a list of spans of the written conversation that hold the assistant's texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN_END = "</turn>\n"
LEARNED_ROLE = "assistant"


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages (conv_id, message, role, text) from events.

    ``events`` has conv_id, message (the turn's place), seq, kind, role and text. Kinds are
    ``message`` (starts one), ``delta`` (appends text), ``edit`` (replaces it) and ``regenerate``
    (starts it anew). Events delivered twice count once, NULL texts are empty, the last role given
    counts, and a message whose start is missing begins with its first event.
    """
    log = events.groupBy("conv_id", "message").agg(
        F.array_sort(F.collect_set(F.struct("seq", "kind", "role", "text"))).alias("log")
    )
    last = F.coalesce(F.array_max(F.transform(F.filter("log", lambda e: e.kind != "delta"), lambda e: e.seq)), F.lit(-1))
    log = log.withColumn("last", last)
    live = F.filter("log", lambda e: F.coalesce(e.seq >= F.col("last"), F.lit(True)))
    roles = F.filter(F.transform("log", lambda e: e.role), lambda role: role.isNotNull())
    return log.select(
        "conv_id",
        "message",
        F.coalesce(F.try_element_at(roles, F.lit(-1)), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: F.coalesce(e.text, F.lit(""))), "").alias("text"),
    )


def escape(text: Column) -> Column:
    """The text with a backslash inside every control string, and before every backslash."""
    text = F.regexp_replace(text, r"\\", r"\\\\")
    text = F.regexp_replace(text, "#(?=##)", r"#\\")
    return F.regexp_replace(text, "</turn>", r"<\\/turn>")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, formatted, and loss_spans (start, length in code points).

    Messages follow each other by their number. A NULL role or text is written as an empty one; an
    empty table gives no conversations, and a NULL conv_id is a conversation too.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    head = F.concat(F.lit("### "), F.regexp_replace(escape(role), ":", r"\\:"), F.lit(": "))
    turns = messages.select("conv_id", "message", head.alias("head"), escape(text).alias("body"), (role == LEARNED_ROLE).alias("learned"))
    turns = turns.withColumn("turn", F.concat("head", "body", F.lit(TURN_END)))
    earlier = Window.partitionBy("conv_id").orderBy("message").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.length("turn")).over(earlier), F.lit(0)) + F.length("head")
    span = F.struct(start.alias("start"), F.length("body").cast("long").alias("length"))
    turns = turns.withColumn("span", F.when(F.col("learned"), span))
    chats = turns.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("message", "turn"))).alias("turns"),
        F.array_sort(F.collect_list("span")).alias("loss_spans"),
    )
    return chats.select("conv_id", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a written conversation: an array of (role, text)."""
    parts = F.filter(F.split(formatted, TURN_END), lambda part: part != "")
    pattern = r"(?s)^### ((?:[^\\:]|\\.)*): (.*)$"
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.regexp_extract(part, pattern, 1)).alias("role"),
            unescape(F.regexp_extract(part, pattern, 2)).alias("text"),
        ),
    )


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before it was written."""
    texts = F.transform(spans, lambda s: unescape(F.substring(formatted, (s.start + 1).cast("int"), s.length.cast("int"))))
    return F.array_join(texts, "")


def conversation_digests(chats: DataFrame) -> DataFrame:
    """Checksums of what can be read back from written conversations."""
    turns = read_turns(F.col("formatted"))
    lines = F.transform(turns, lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    learned = learned_text(F.col("formatted"), F.col("loss_spans"))
    return chats.select(
        "conv_id",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
