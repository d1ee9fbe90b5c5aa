"""Text sinks for rank vectors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.quoting import compact_line, tuple_line

# Java regex: one or more characters, none of them ASCII whitespace.
NO_WHITESPACE = r"\A[^ \t\n\r\x0B\f]+\z"

LINE_FORMATS = {"compact": compact_line, "tuple": tuple_line}


def with_rank_lines(ranks: DataFrame, fmt: str = "compact") -> DataFrame:
    """``ranks`` plus a ``line`` column rendered in ``fmt`` ('compact' or 'tuple')."""
    render = LINE_FORMATS[fmt]
    return ranks.withColumn("line", render(F.col("url"), F.col("rank")))


def write_lines(lines: DataFrame, path: str, column: str = "line") -> None:
    """Write one text line per row to the folder ``path``; fail if it exists."""
    lines.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_ranks(ranks: DataFrame, path: str, fmt: str = "compact") -> None:
    """Write ``(url, rank)`` rows as text lines in ``fmt``; fail if ``path`` exists."""
    write_lines(with_rank_lines(ranks, fmt), path)


def refuse_existing(spark: SparkSession, path: str) -> None:
    """Raise an error if ``path`` exists, so that a long job doesn't fail only when it writes."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    if target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target):
        raise FileExistsError(f"{path} exists already")


def can_be_stated() -> Column:
    """Whether a link (src, dst) can be a dump line: neither end is empty or holds white space."""
    return F.coalesce(F.col("src").rlike(NO_WHITESPACE) & F.col("dst").rlike(NO_WHITESPACE), F.lit(False))


def write_dump(links: DataFrame, path: str, predicate: str) -> DataFrame:
    """Write ``(src, dst)`` links as a sorted bzip2 link dump to the new folder ``path``.

    Its files, read in order of name, hold one line per link in code-point order. Returns
    the links that can't be stated as a line, as an end is empty or holds white space.
    """
    refuse_existing(links.sparkSession, path)
    dump_lines(links.where(can_be_stated()), predicate).orderBy("value").write.option("compression", "bzip2").text(path)
    return links.where(~can_be_stated())


def dump_lines(links: DataFrame, predicate: str) -> DataFrame:
    """``value``: the dump line of each link."""
    return links.select(F.concat_ws(" ", "src", F.lit(predicate), "dst", F.lit(".")).alias("value"))
