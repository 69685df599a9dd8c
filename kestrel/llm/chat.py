"""Formats conversations as training texts that can be read back exactly.

A conversation is ``<s>``, its turns and ``</s>``; a turn is ``[INST role]text[/INST]`` with
the role URL-encoded. A text that the parser would not give back as it was, because it holds a
control string, gets a backslash behind the first character of each; one that already has
backslashes there gets one more. The parser takes one away again. Everything runs as
DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

# What begins a control string, any backslashes put inside it, and its rest.
_CONTROL = r"([\[<])(\\*)(/?(?:INST|s>))"
_BARE_CONTROL = r"[\[<]/?(?:INST|s>)"
_ESCAPED = r"([\[<])\\(\\*)(/?(?:INST|s>))"
_HEAD = r"^\[INST ([^\]]*)\]"


def _unescaped(text: Column) -> Column:
    return F.regexp_replace(text, _ESCAPED, "$1$2$3")


def _escaped(text: Column) -> Column:
    """``text``, with its control strings broken up if reading it back would change it."""
    read_back = _unescaped(F.split(text, _BARE_CONTROL)[0])
    return F.when(read_back == text, text).otherwise(F.regexp_replace(text, _CONTROL, r"$1\\$2$3"))


def parsed_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of (role, text)."""
    inside = F.regexp_replace(formatted, r"^<s>|</s>$", "")
    turns = F.filter(F.split(inside, r"\[/INST\]"), lambda turn: turn != "")
    return F.transform(
        turns,
        lambda turn: F.struct(
            F.url_decode(F.regexp_extract(turn, _HEAD, 1)).alias("role"),
            _unescaped(F.regexp_replace(turn, _HEAD, "")).alias("text"),
        ),
    )


def format_conversations(df: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per ``conv_id``: ``formatted``, ``loss_spans`` and ``identical``.

    ``df`` holds ``conv_id``, ``turn``, ``role`` and ``text``. Turns are ordered by ``turn`` (null first),
    equal ones by role and text; a null role or text is empty, and repeated rows are repeated
    turns. ``loss_spans`` are the (start, length) in ``formatted`` of the texts to learn from, those
    of ``trained_role``. ``identical`` tells that the parser gives back the very turns that went in.
    """
    turns = df.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    head = F.concat(F.lit("[INST "), F.url_encode("role"), F.lit("]"))
    turns = turns.withColumn("head", head).withColumn("body", _escaped(F.col("text")))
    size = F.char_length("head") + F.char_length("body") + len("[/INST]")
    until_here = Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    placed = turns.withColumn("end", F.sum(size).over(until_here) + len("<s>")).select(
        "conv_id",
        F.struct(
            "end",
            "role",
            F.xxhash64("role", "text").alias("source"),
            F.concat("head", "body", F.lit("[/INST]")).alias("rendered"),
            F.char_length("body").cast("long").alias("length"),
        ).alias("turn"),
    )
    whole = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    formatted = F.concat(F.lit("<s>"), F.array_join("turns.rendered", ""), F.lit("</s>"))
    spans = F.transform(
        F.filter("turns", lambda turn: turn.role == trained_role),
        lambda turn: F.struct((turn.end - len("[/INST]") - turn.length).alias("start"), turn.length.alias("length")),
    )
    whole = whole.select("conv_id", formatted.alias("formatted"), spans.alias("loss_spans"), F.col("turns.source").alias("source"))
    read_back = F.transform(parsed_turns(F.col("formatted")), lambda turn: F.xxhash64(turn.role, turn.text))
    return whole.withColumn("identical", read_back == F.col("source")).drop("source")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Per conversation, as read back from ``formatted``: turns, the text under ``loss_spans`` and their hashes."""
    under_mask = F.transform(
        "loss_spans",
        lambda span: _unescaped(F.col("formatted").substr((span.start + 1).cast("int"), span.length.cast("int"))),
    )
    read = formatted.select(
        "conv_id", "identical", F.char_length("formatted").cast("long").alias("formatted_chars"),
        parsed_turns(F.col("formatted")).alias("turns"), F.array_join(under_mask, "").alias("learnt"),
    )
    everything = F.array_join(F.transform("turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(everything, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        "formatted_chars",
        "identical",
    )
