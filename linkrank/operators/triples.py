"""Parsing link-dump lines into triples and link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.functions.tokens import ASCII_WHITESPACE_RUN, piece, strip_ascii, triple_tokens

# Java regex: a Unicode white-space character (the White_Space property).
UNICODE_WHITESPACE = r"\p{IsWhite_Space}"


def parse_triples(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per line: the kept columns plus subject, predicate and object.

    Missing pieces are NULL; a blank or one-token line has its single (possibly
    empty) piece as subject. Pieces keep brackets, quotes and case.
    """
    keep = tuple(c for c in keep if c in lines.columns)
    t = triple_tokens(value_col)
    return lines.select(
        *keep,
        piece(t, 0).alias("subject"),
        piece(t, 1).alias("predicate"),
        piece(t, 2).alias("object"),
    )


def tokenized_lines(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """The kept columns plus ``_t``, the line split as far as its third piece (split once)."""
    keep = tuple(c for c in keep if c in lines.columns)
    return lines.select(*keep, triple_tokens(value_col).alias("_t"))


def _emit(tokenized: DataFrame, keep: tuple[str, ...], fields: dict[str, int]) -> DataFrame:
    """One output row per tokenized line with three or more pieces.

    A generator (``inline`` of a one-element array, NULL for short lines) emits
    the rows, so the split computed below it is not re-evaluated by a filter
    pushed down into the scan.
    """
    t = F.col("_t")
    row = F.struct(*[piece(t, i).alias(name) for name, i in fields.items()])
    keep = tuple(c for c in keep if c in tokenized.columns)
    return tokenized.select(*keep, F.inline(F.when(F.size(t) >= 3, F.array(row))))


def triples(lines: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Only the lines that give a triple (three or more pieces): kept columns, subject, predicate, object."""
    return _emit(tokenized_lines(lines, value_col, keep), keep, {"subject": 0, "predicate": 1, "object": 2})


def extract_edges(parsed: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Link rows ``(src, dst)`` from parsed triples, repeats kept, predicate dropped."""
    keep = tuple(c for c in keep if c in parsed.columns)
    return parsed.where(F.col("object").isNotNull()).select(
        *keep, F.col("subject").alias("src"), F.col("object").alias("dst")
    )


def edges_of_tokens(tokenized: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(*keep, src, dst)`` link rows from ``tokenized_lines`` output, repeats kept."""
    return _emit(tokenized, keep, {"src": 0, "dst": 2})


def dump_edges(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """``(src, dst)`` link rows of every line that gives a triple, repeats kept."""
    return edges_of_tokens(tokenized_lines(lines, value_col))


def validate_triple_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Classify each line against the plain ``<s> <p> <o> .`` form.

    status is the first that applies: ``blank``, ``comment`` (starts with #),
    ``literal`` (third piece starts with a double quote), ``short`` (under three
    pieces), ``ok`` (four pieces, three bracketed terms without whitespace and a
    final dot), else ``malformed``. Subject, predicate and object are filled for
    ``ok`` lines only.
    """
    stripped = strip_ascii(value_col)
    t = F.split(stripped, ASCII_WHITESPACE_RUN, -1)

    def term_ok(c):
        return c.startswith("<") & c.endswith(">") & ~c.rlike(UNICODE_WHITESPACE)

    p0, p1, p2, p3 = (piece(t, i) for i in range(4))
    n = F.size(t)
    status = (
        F.when(stripped == "", "blank")
        .when(stripped.startswith("#"), "comment")
        .when(F.coalesce(p2.startswith('"'), F.lit(False)), "literal")
        .when(n < 3, "short")
        .when((n == 4) & term_ok(p0) & term_ok(p1) & term_ok(p2) & (p3 == "."), "ok")
        .otherwise("malformed")
    )
    with_status = lines.select("line_id", t.alias("_t"), status.alias("status"))
    ok = F.col("status") == "ok"
    return with_status.select(
        "line_id",
        "status",
        F.when(ok, piece(F.col("_t"), 0)).alias("subject"),
        F.when(ok, piece(F.col("_t"), 1)).alias("predicate"),
        F.when(ok, piece(F.col("_t"), 2)).alias("object"),
    )
