"""Word frequencies over text lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from kestrel.functions.text import ascii_only, has_ascii, raw_tokens, word_tokens


def _count_tokens(lines: DataFrame, tokens: Column) -> DataFrame:
    # Tokens whose ASCII form is empty (no ASCII character at all) are dropped before
    # the shuffle; the word is a function of the token, so this equals dropping them
    # after counting. The test stops at the first ASCII character.
    exploded = lines.select(F.explode(tokens).alias("token"))
    kept = exploded.filter(has_ascii(F.col("token")))
    return (
        kept.groupBy("token")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("token", ascii_only(F.col("token")).alias("word"), "n")
    )


def word_count_raw(lines: DataFrame, col: str = "value") -> DataFrame:
    """Whitespace tokens with case and punctuation, their ASCII form and count."""
    return _count_tokens(lines, raw_tokens(F.col(col)))


def word_count_normalized(lines: DataFrame, col: str = "value") -> DataFrame:
    """Lower-cased word tokens (letters, numbers, underscore), ASCII form and count."""
    return _count_tokens(lines, word_tokens(F.col(col)))


def word_count_sorted(lines: DataFrame, col: str = "value") -> DataFrame:
    """Normalised counts from rarest to most frequent, ties by token code points."""
    return word_count_normalized(lines, col).orderBy("n", "token")


def word_token_rows(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per normalised token occurrence."""
    return lines.select(F.explode(word_tokens(F.col(col))).alias("token"))
