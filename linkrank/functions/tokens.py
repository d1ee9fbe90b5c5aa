"""Tokenising link-dump lines.

A dump line is split at runs of ASCII whitespace (space, tab, LF, CR, VT, FF).
A leading or trailing run yields an empty piece, exactly as Java's
``String.split`` with a negative limit does, so a line with leading blanks
shifts its fields. Other Unicode spaces (for example U+00A0) are ordinary
characters. The first three pieces are subject, predicate and object.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex for one or more ASCII whitespace characters: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE_RUN = r"[ \t\n\r\x0B\f]+"
# The ASCII whitespace characters: space, tab, LF, CR, VT, FF.
ASCII_WHITESPACE = " \t\n\r\x0b\f"


def tokens(value: Column | str, limit: int = -1) -> Column:
    """Array of the pieces of ``value`` between ASCII whitespace runs.

    With a positive ``limit`` the split stops after ``limit - 1`` runs and the
    last element holds the rest of the line; the earlier pieces are the same.
    """
    return F.split(F.col(value) if isinstance(value, str) else value, ASCII_WHITESPACE_RUN, limit)


def triple_tokens(value: Column | str) -> Column:
    """Pieces enough to read subject, predicate and object (the rest stays joined)."""
    return tokens(value, 4)


def strip_ascii(value: Column | str) -> Column:
    """``value`` without leading and trailing ASCII whitespace."""
    col = F.col(value) if isinstance(value, str) else value
    return F.btrim(col, F.lit(ASCII_WHITESPACE))


def piece(tokens_col: Column, index: int) -> Column:
    """Zero-based piece of a token array, NULL when the array is shorter."""
    return F.get(tokens_col, index)
