"""Rendering ranks as text lines, in the two formats the ranking jobs write."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F


def number_text(rank: Column) -> Column:
    """Text of a double that reads back as the same double (Spark's shortest form)."""
    return rank.cast("string")


def python_quoted(url: Column) -> Column:
    """``url`` quoted the way Python's ``repr`` quotes a string.

    Backslashes are doubled; the string is wrapped in double quotes when it holds
    a single quote and no double quote, otherwise in single quotes with inner
    single quotes escaped.
    """
    escaped = F.replace(url, F.lit("\\"), F.lit("\\\\"))
    use_double = F.contains(url, F.lit("'")) & ~F.contains(url, F.lit('"'))
    return F.when(use_double, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(
        F.concat(F.lit("'"), F.replace(escaped, F.lit("'"), F.lit("\\'")), F.lit("'"))
    )


def compact_line(url: Column, rank: Column) -> Column:
    """``(<url>,1.5)``: the table-mode job's line."""
    return F.concat(F.lit("("), url, F.lit(","), number_text(rank), F.lit(")"))


def tuple_line(url: Column, rank: Column) -> Column:
    """``('<url>', 1.5)``: the row-at-a-time job's line (a printed Python tuple)."""
    return F.concat(F.lit("("), python_quoted(url), F.lit(", "), number_text(rank), F.lit(")"))


def _python_text(values: pd.Series) -> pd.Series:
    return values.map(str)


def python_number_text(rank: Column) -> Column:
    """Doubles printed the way Python prints a float (``12000000.0``, not ``1.2E7``)."""
    return F.pandas_udf(_python_text, "string")(rank)


def preview_line(url: Column, rank: Column) -> Column:
    """``<url> has rank: 1.5.``: the exploration printout, numbers as Python prints them.

    Meant for short previews: the number text is made in a vectorised Python
    function, so it matches Python's float printing exactly.
    """
    return F.concat(url, F.lit(" has rank: "), python_number_text(rank), F.lit("."))
