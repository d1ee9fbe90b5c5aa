"""Training text from chat logs, rebuilt from their events.

A chat service logs events, not messages: a reply arrives in pieces, and users edit or
regenerate messages. Events are gathered per message and folded in order: ``delta``
appends a piece, while ``edit`` and ``regenerate`` drop what the message held and begin
anew with their own text. The final messages are then rendered turn by turn, with a mask
that marks the assistant's texts, on which a model is trained.

A rendered turn reads ``<turn ROLE>TEXT</turn>`` and a line break. In roles and texts, &
< > are written as &amp; &lt; &gt;, so no text can pass for markup and every text can be
read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.sources.tables import read_table

EVENT_COLUMNS = ["conv_id", "message_id", "turn", "role", "seq", "kind", "text"]


def escape(text: Column) -> Column:
    for char, code in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in ((">", "&gt;"), ("<", "&lt;"), ("&", "&amp;")):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def fold_events(events: DataFrame) -> DataFrame:
    """The final messages (conv_id, message_id, turn, role, text) of ``events`` (EVENT_COLUMNS).

    Events apply in order of seq, then kind and text. Null texts are empty, unknown kinds
    append like deltas, and exact repeats of an event count once. The turn and role are
    those of the last event that has them.
    """
    event = F.struct("seq", "kind", "text", "turn", "role")
    gathered = events.groupBy("conv_id", "message_id").agg(F.array_sort(F.collect_set(event)).alias("log"))
    restarts = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i + 1).otherwise(1))
    current = gathered.withColumn("first", F.array_max(restarts))
    last = lambda name: F.element_at(F.filter(F.col("log")[name], lambda x: x.isNotNull()), -1)
    return current.select(
        "conv_id", "message_id",
        F.when(F.exists(F.col("log")["turn"], F.isnotnull), last("turn")).alias("turn"),
        F.when(F.exists(F.col("log")["role"], F.isnotnull), last("role")).alias("role"),
        F.array_join(F.slice("log", F.col("first"), F.size("log"))["text"], "").alias("text"),
    )


def format_chats(events: DataFrame) -> DataFrame:
    """One row per conversation: conv_id, ``segments`` and ``formatted``.

    ``formatted`` is the rendered conversation. ``segments`` cuts the same text into
    pieces (text, loss); loss marks the assistant's texts. Turns stand in order of turn,
    then message_id; null turns come first. A null role is rendered as an empty one.
    Events without a conv_id form one conversation. A conversation is one training
    example and so must fit into one row.
    """
    role, text = F.coalesce("role", F.lit("")), escape(F.col("text"))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    pieces = F.array(
        piece(F.concat(F.lit("<turn "), escape(role), F.lit(">")), F.lit(False)),
        piece(text, role == "assistant"),
        piece(F.lit("</turn>\n"), F.lit(False)),
    )
    turns = fold_events(events).select("conv_id", F.struct("turn", "message_id", pieces.alias("pieces")).alias("said"))
    return (
        turns.groupBy("conv_id")
        .agg(F.flatten(F.array_sort(F.collect_list("said"))["pieces"]).alias("segments"))
        .withColumn("formatted", F.array_join(F.col("segments")["text"], ""))
    )


def read_turns(formatted: Column) -> Column:
    """The (role, text) turns that a rendered conversation holds."""
    parts = F.filter(F.split(formatted, "<"), lambda part: part.startswith("turn "))
    end = lambda part: F.instr(part, ">")
    return F.transform(
        parts,
        lambda part: F.struct(
            unescape(F.substr(part, F.lit(6), end(part) - 6)).alias("role"),
            unescape(F.substr(part, end(part) + 1)).alias("text"),
        ),
    )


def conversation_events(conversations: DataFrame) -> DataFrame:
    """A table of finished turns (conv_id, turn, role, text) as events: one delta each."""
    return conversations.select(
        "conv_id", F.monotonically_increasing_id().alias("message_id"), "turn", "role",
        F.lit(0).alias("seq"), F.lit("delta").alias("kind"), F.coalesce("text", F.lit("")).alias("text"),
    )


def training_chats(conversations: DataFrame) -> DataFrame:
    """Digests of the rendered ``conversations``, all read back from the rendered text."""
    chats = format_chats(conversation_events(conversations)).withColumn("turns", read_turns(F.col("formatted")))
    trained = unescape(F.array_join(F.filter("segments", lambda s: s["loss"])["text"], ""))
    said = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return chats.withColumn("trained", trained).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(said, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
