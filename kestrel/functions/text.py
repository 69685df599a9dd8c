"""Tokenisers and text cleaning as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# A raw token is a maximal run of characters that are not whitespace in Python's
# sense: Unicode separators (category Z), tab, line feed, vertical tab, form feed,
# carriage return, the information separators U+001C-U+001F and next-line U+0085.
RAW_TOKEN_PATTERN = r"[^\p{Z}\t-\r\x{1C}-\x{1F}\x{85}]+"

# A word token is a maximal run of Unicode letters (L), numbers (N) and underscores.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]+"

# Characters that are not ASCII (code points above U+007F), and those that are.
NON_ASCII_PATTERN = r"[^\x{00}-\x{7F}]"
ASCII_CHAR_PATTERN = r"[\x{00}-\x{7F}]"

# The Unicode replacement character, which stands for an undecodable byte.
REPLACEMENT_CHAR = "�"


def raw_tokens(col: Column) -> Column:
    """Array of whitespace-separated tokens, case and punctuation kept."""
    return F.regexp_extract_all(col, F.lit(RAW_TOKEN_PATTERN), 0)


def word_tokens(col: Column) -> Column:
    """Array of lower-cased word tokens (letters, numbers, underscore)."""
    return F.regexp_extract_all(F.lower(col), F.lit(WORD_TOKEN_PATTERN), 0)


def ascii_only(col: Column) -> Column:
    """The string with every non-ASCII character deleted."""
    return F.regexp_replace(col, NON_ASCII_PATTERN, "")


def has_ascii(col: Column) -> Column:
    """True when the string has at least one ASCII character (its ASCII form is not empty)."""
    return col.rlike(ASCII_CHAR_PATTERN)


def drop_replacement_chars(col: Column) -> Column:
    """The string with every U+FFFD replacement character deleted."""
    return F.replace(col, F.lit(REPLACEMENT_CHAR), F.lit(""))
