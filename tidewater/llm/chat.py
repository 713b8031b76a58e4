"""Format conversations with a chat template that can be read back exactly.

A turn is written as ``[INST]role[/INST]text</s>``.  Each written turn is parsed
again; where the parser does not recover the turn, because its text holds the
template's own marks, the marks inside are escaped with a backslash and the turn
then reads back the same.  The loss covers the texts of assistant turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The template's marks, and where an escaping backslash goes.
MARK = r"([\[<]/?)(\\*)(INST\]|s>)"
ESCAPED = r"([\[<]/?)\\(\\*)(INST\]|s>)"
TURN = r"(?s)\[INST\](.*?)\[/INST\](.*?)</s>"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Add one backslash inside every mark."""
    return F.regexp_replace(text, MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    """Take one backslash out of every escaped mark."""
    return F.regexp_replace(text, ESCAPED, "$1$2$3")


def write_turn(role: Column, text: Column) -> Column:
    """One turn in the template."""
    return F.concat(F.lit("[INST]"), role, F.lit("[/INST]"), text, F.lit("</s>"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    roles = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(1))
    texts = F.regexp_extract_all(formatted, F.lit(TURN), F.lit(2))
    return F.zip_with(roles, texts, lambda r, t: F.struct(unescape(r).alias("role"), unescape(t).alias("text")))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One formatted text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Returns ``conv_id``, ``n_turns``, ``formatted`` and ``loss_spans``,
    the code-point ranges (``start``, ``length``) of ``formatted`` that count for
    the loss.  Null roles and texts are empty.  Turns with the same number, repeated
    rows among them, follow each other by role and text; null numbers come first.
    Rows without a ``conv_id`` form one conversation.
    """
    source = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                          F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                          F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    plain = write_turn(F.col("role"), F.col("text"))
    same = read_turns(plain) == F.array(F.struct("role", "text"))
    written = source.select(
        "conv_id", "turn", "role", "text",
        F.when(same, F.col("role")).otherwise(escape(F.col("role"))).alias("safe_role"),
        F.when(same, F.col("text")).otherwise(escape(F.col("text"))).alias("safe_text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    piece = write_turn(F.col("safe_role"), F.col("safe_text"))
    placed = written.select(
        "conv_id", "role", piece.alias("piece"), F.length("safe_text").alias("length"),
        F.row_number().over(order).alias("nth"),
        F.sum(F.length(piece)).over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("end"))
    start = F.col("end") - F.lit(len("</s>")) - F.col("length")
    trained = F.when(F.col("role") == TRAINED_ROLE, F.struct(start.alias("start"), F.col("length").cast("long").alias("length")))
    return placed.groupBy("conv_id").agg(
        F.count("*").alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("nth", "piece"))), lambda t: t.piece), "")
        .alias("formatted"),
        F.array_sort(F.collect_list(trained)).alias("loss_spans"))


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests of what a formatted conversation holds, recovered from its text alone.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (role, newline, text, newline
    of each turn), ``loss_chars``, ``loss_sha256`` (the unescaped text under the loss
    spans) and ``formatted_chars``.
    """
    turns = read_turns(F.col("formatted"))
    spans = F.transform("loss_spans", lambda s: unescape(
        F.substring(F.col("formatted"), (s.start + 1).cast("int"), s.length.cast("int"))))
    read = formatted.select("conv_id", turns.alias("turns"), F.array_join(spans, "").alias("loss"),
                            F.length("formatted").cast("long").alias("formatted_chars"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
                       F.length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                       "formatted_chars")
