"""Tokenisers as Spark column expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of word tokens: anything but ASCII letters, digits and '_'.
NON_WORD = r"[^a-z0-9_]+"
# White-space characters that separate pieces of a line, one piece boundary each.
WHITE_SPACE = "[ \\t\\n\\x0B\\f\\r]"


def word_tokens(line: Column) -> Column:
    """Lower-cased word tokens of a line: the line is lower-cased (full Unicode case
    mapping), split on runs of non-word characters, and empty pieces dropped."""
    return F.filter(F.split(F.lower(line), NON_WORD, -1), lambda t: t != "")


def space_pieces(line: Column) -> Column:
    """Pieces of a line split at every single white-space character, case kept.

    Empty pieces between adjacent separators are kept; empty pieces at the end are
    dropped; a line of separators only (or an empty line) gives an empty list.
    """
    trimmed = F.regexp_replace(line, WHITE_SPACE + "+$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, WHITE_SPACE, -1))
