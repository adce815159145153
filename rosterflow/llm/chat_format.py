"""Chat conversations as one training text each, checked by reading every text back.

A turn is written as ``<s>``, its role, a line feed, its text and ``</s>``;
turns that carry no training loss have their content between ``[INST]`` and
``[/INST]``.  The parser splits at these control strings and takes one
backslash out of anything that looks like an escaped one.  A conversation is
first written as it is.  If the parser does not return exactly its turns, it is
written again with one backslash more inside every control string, or escaped
control string, of its contents, which always reads back the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, MUTE, UNMUTE = "<s>", "</s>", "[INST]", "[/INST]"

# A control string with any number of backslashes after its first character.
_CONTROL = r"([<\[])(\\*)(/?(?:s>|INST\]))"
_ESCAPED = r"([<\[])\\(\\*/?(?:s>|INST\]))"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, _CONTROL, r"$1\\$2$3")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, r"$1$2")


def _escape_role(role: Column) -> Column:
    return _escape(F.replace(F.replace(role, F.lit("\\"), F.lit("\\\\")), F.lit("\n"), F.lit("\\n")))


def _unescape_role(role: Column) -> Column:
    # Backslash pairs are set aside first, so that the letter after one is not taken for a line feed.
    aside = F.replace(_unescape(role), F.lit("\\\\"), F.lit("\n"))
    parts = F.transform(F.split(aside, "\n", -1), lambda part: F.replace(part, F.lit("\\n"), F.lit("\n")))
    return F.array_join(parts, "\\")


def render(turns: Column, learn_from: str, escaped: bool) -> Column:
    """The text of an array of turns (``role``, ``text``)."""

    def one(turn: Column) -> Column:
        role, text = turn["role"], turn["text"]
        body = F.concat(_escape_role(role) if escaped else role, F.lit("\n"), _escape(text) if escaped else text)
        return F.concat(
            F.lit(OPEN), F.when(role == learn_from, body).otherwise(F.concat(F.lit(MUTE), body, F.lit(UNMUTE))), F.lit(CLOSE)
        )

    return F.array_join(F.transform(turns, one), "")


def parse(formatted: Column) -> Column:
    """The turns of a formatted text: ``role``, ``text`` and whether the text is under the loss (``learned``)."""

    def one(piece: Column) -> Column:
        body = F.substr(piece, F.lit(len(OPEN) + 1))
        muted = body.startswith(MUTE) & body.endswith(UNMUTE)
        inner = F.when(
            muted, F.substr(body, F.lit(len(MUTE) + 1), F.greatest(F.length(body) - len(MUTE) - len(UNMUTE), F.lit(0)))
        ).otherwise(body)
        role = F.substring_index(inner, "\n", 1)
        return F.struct(
            _unescape_role(role).alias("role"),
            _unescape(F.substr(inner, F.length(role) + 2)).alias("text"),
            (~muted).alias("learned"),
        )

    pieces = F.split(formatted, CLOSE, -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), one)


def format_conversations(conversations: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """Write every conversation of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) as one text.

    One row per ``conv_id``: ``formatted``; ``escaped``, whether its contents
    had to be escaped; and ``turns``, what the parser reads from ``formatted``.
    Turns follow ``turn``, then role and text; repeated rows are turns of their
    own.  Null roles and texts count as empty, a null ``conv_id`` is one
    conversation, and other columns are ignored.  A conversation becomes one
    value, so the longest one must fit into a task.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    source = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("source"))
    source = source.select("conv_id", F.transform("source", lambda t: F.struct(t["role"], t["text"])).alias("source"))

    def same(formatted: Column) -> Column:
        return F.transform(parse(formatted), lambda t: F.struct(t["role"], t["text"])) == F.col("source")

    plain = source.withColumn("plain", render(F.col("source"), learn_from, escaped=False))
    chosen = plain.withColumn("escaped", ~same(F.col("plain"))).withColumn(
        "formatted", F.when(F.col("escaped"), render(F.col("source"), learn_from, escaped=True)).otherwise(F.col("plain"))
    )
    return chosen.select("conv_id", "formatted", "escaped", parse(F.col("formatted")).alias("turns"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and describe what reads back from the result, one row per ``conv_id``."""
    done = format_conversations(conversations)
    everything = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"]), "")
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.length(learned).cast("long").alias("loss_chars"),
        F.sha2(learned, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "escaped",
    )
