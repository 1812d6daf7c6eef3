"""Chat training texts from event logs.

A log holds what happened to each message: streamed pieces (``delta``), a new wording (``edit``)
and a fresh start of an answer (``regenerate``).  ``final_messages`` folds each message's events in
sequence order, and ``rendered`` joins the messages of a conversation into one marked-up text with
the byte ranges that a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.text import let

START, END = "<|im_start|>", "<|im_end|>"
LINE = "<|nl|>"


def escaped(text: Column) -> Column:
    """``text`` with one more bar after each ``<|``, so that it holds no control string."""
    return F.replace(text, F.lit("<|"), F.lit("<||"))


def unescaped(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def final_messages(events: DataFrame) -> DataFrame:
    """Fold ``events`` (conv_id, turn, seq, event, role, text) into one row per message.

    Events apply by ``seq``: ``delta`` appends, ``edit`` replaces what was there, ``regenerate``
    drops it.  Other or NULL events count as ``delta``, NULL texts as empty; events with equal
    ``seq`` apply in order of event and text.  The role is that of the message's last event that
    names one, else empty.  Messages are grouped by (conv_id, turn), so that one long
    conversation is folded by many tasks.
    """
    resets = F.col("event").isin("edit", "regenerate")
    log = F.sort_array(F.collect_list(F.struct(
        "seq", F.coalesce("event", F.lit("delta")).alias("event"),
        F.when(F.col("event") == "regenerate", "").otherwise(F.coalesce("text", F.lit(""))).alias("text"),
        F.coalesce(resets, F.lit(False)).alias("resets"), "role")))
    folded = events.groupBy("conv_id", "turn").agg(log.alias("log"))
    last_reset = F.coalesce(F.array_max(F.transform("log", lambda e, k: F.when(e["resets"], k))), F.lit(0))
    live = F.slice("log", F.col("from") + 1, F.size("log"))
    roles = F.filter(F.transform("log", lambda e: e["role"]), lambda r: r.isNotNull())
    return folded.withColumn("from", last_reset).select(
        "conv_id", "turn",
        F.coalesce(F.get(roles, F.size(roles) - 1), F.lit("")).alias("role"),
        F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"))


def rendered(messages: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``formatted`` text and ``loss_spans``, sorted by turn.

    ``loss_spans`` are the ranges (``start``, ``bytes``) of the UTF-8 text that hold what
    ``trained_role`` said, without marks.  Byte ranges are cut out without counting characters
    from the start of the text.
    """
    role = F.replace(escaped(F.coalesce("role", F.lit(""))), F.lit("\n"), F.lit(LINE))
    head = F.concat(F.lit(START), role, F.lit("\n"))
    body = escaped(F.coalesce("text", F.lit("")))
    turns = messages.select(
        "conv_id", "turn", F.octet_length(head).cast("long").alias("head"), F.octet_length(body).cast("long").alias("body"),
        (F.coalesce("role", F.lit("")) == trained_role).alias("trained"),
        F.concat(head, body, F.lit(END + "\n")).alias("part"))
    before = Window.partitionBy("conv_id").orderBy("turn", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("at", F.coalesce(F.sum(F.octet_length("part")).over(before), F.lit(0)))
    parts = F.sort_array(F.collect_list(F.struct("at", "part")))
    spans = F.sort_array(F.collect_list(F.when(F.col("trained"), F.struct(
        (F.col("at") + F.col("head")).alias("start"), F.col("body").alias("bytes")))))
    return placed.groupBy("conv_id").agg(parts.alias("parts"), spans.alias("loss_spans")).select(
        "conv_id", F.array_join(F.transform("parts", lambda p: p["part"]), "").alias("formatted"), "loss_spans")


def parsed(formatted: Column) -> Column:
    """The (role, text) pairs that ``rendered`` wrote, with escapes undone."""
    parts = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(parts, F.lit(1), F.size(parts) - 1)
    head = len(START)

    def turn(part: Column) -> Column:
        line_end = F.instr(part, "\n")
        role = F.substring(part, F.lit(head + 1), line_end - head - 1)
        return F.struct(unescaped(F.replace(role, F.lit(LINE), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(part, line_end + 1, F.length(part))).alias("text"))

    return F.transform(turns, turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """Everything under the loss spans, unescaped, with nothing between."""
    def cut(data: Column) -> Column:
        return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.decode(
            F.substring(data, (s["start"] + 1).cast("int"), s["bytes"].cast("int")), "UTF-8"))), "")

    return let(F.encode(formatted, "UTF-8"), cut)


def summary(chats: DataFrame) -> DataFrame:
    """Read ``rendered`` texts back: turn count, digests of all turns and of the trained text."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return (chats.withColumn("turns", parsed(F.col("formatted")))
            .withColumn("trained", trained_text(F.col("formatted"), F.col("loss_spans")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                    F.sha2(turns, 256).alias("turns_sha256"),
                    F.length("trained").cast("long").alias("loss_chars"),
                    F.sha2("trained", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
