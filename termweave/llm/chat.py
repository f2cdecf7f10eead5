"""Conversations as training text, with a grammar that reads back exactly.

A turn is written as ``[INST]role[/INST]text</s>``.  Every turn is parsed again
after rendering; where the parser does not return the turn itself, because its
content holds control strings, that content is escaped with backslashes.  The
whole conversation is then parsed and compared with its source once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE, END = "[INST]", "[/INST]", "</s>"
_CONTROL = r"(/?INST\]|/s>)"


def escape(text: Column) -> Column:
    """Put one more backslash into every control string, escaped ones included."""
    return F.regexp_replace(text, r"([\[<])(\\*)" + _CONTROL, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take the backslash away that ``escape`` put in."""
    return F.regexp_replace(text, r"([\[<])\\(\\*)" + _CONTROL, "$1$2$3")


def render_turn(role: Column, text: Column) -> Column:
    return F.concat(F.lit(OPEN), role, F.lit(CLOSE), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""

    def turn(piece: Column) -> Column:
        split = F.instr(piece, CLOSE)
        role = F.substring(piece, F.lit(len(OPEN) + 1), split - len(OPEN) - 1)
        text = F.substring(piece, split + len(CLOSE), F.length(piece))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, END)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), turn)


def format_conversations(conversations: DataFrame) -> DataFrame:
    """(``conv_id``, ``formatted``, ``loss_spans``) per conversation.

    ``conversations`` has one row per turn: ``conv_id``, ``turn``, ``role`` and
    ``text``.  Turns are ordered by ``turn`` (null first), then role and text;
    repeated rows stay.  Null roles and texts count as empty.  ``loss_spans``
    are the (start, end) code point offsets of the assistant's texts in
    ``formatted``.  A conversation is one value, so its turns meet in one task.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    source = F.array(F.struct("role", "text"))
    plain = render_turn(F.col("role"), F.col("text"))
    identical = parse_turns(plain) == source
    written = turns.select(
        "conv_id", "turn", "role", "text",
        F.when(identical, F.col("role")).otherwise(escape(F.col("role"))).alias("written_role"),
        F.when(identical, F.col("text")).otherwise(escape(F.col("text"))).alias("written_text"),
    ).withColumn("piece", render_turn(F.col("written_role"), F.col("written_text")))
    before = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    placed = written.withColumn("start", F.coalesce(F.sum(F.length("piece").cast("long")).over(before), F.lit(0)))
    text_start = F.col("start") + len(OPEN) + F.length("written_role") + len(CLOSE)
    span = F.when(F.col("role") == "assistant", F.struct(text_start.alias("start"), (text_start + F.length("written_text")).alias("end")))
    gathered = placed.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("start", "piece", "role", "text"))).alias("turns"),
        F.array_sort(F.collect_list(span)).alias("loss_spans"),
    )
    formatted = gathered.select("conv_id", F.array_join("turns.piece", "").alias("formatted"), "loss_spans", "turns")
    unchanged = parse_turns(F.col("formatted")) == F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text")))
    checked = F.when(unchanged, F.col("formatted")).otherwise(F.raise_error(F.lit("a formatted conversation does not read back")))
    return formatted.select("conv_id", checked.alias("formatted"), "loss_spans")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Turns, lengths and checksums of formatted conversations, all read back from the formatted text."""
    masked = F.transform("loss_spans", lambda s: unescape(F.substring("formatted", (s.start + 1).cast("int"), (s.end - s.start).cast("int"))))
    read = formatted.select("conv_id", "formatted", parse_turns(F.col("formatted")).alias("turns"), F.array_join(masked, "").alias("loss"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
