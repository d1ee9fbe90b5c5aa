"""Column expressions that cut texts into words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A run of these characters separates two words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"
NOT_ALPHANUMERIC = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    plain = F.octet_length(text) == F.length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def split_words(text: Column, separators: str) -> Column:
    """The words of ``text`` between runs of ``separators``; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def spaced_words(text: Column) -> Column:
    """Words between white space, unchanged."""
    return split_words(text, WHITE_SPACE)


def plain_words(text: Column) -> Column:
    """Lower-case words of ASCII letters, digits and any characters beyond ASCII."""
    return split_words(ascii_lower(text), NOT_ALPHANUMERIC)
