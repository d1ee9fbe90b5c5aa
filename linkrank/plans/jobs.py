"""The file-to-file ranking job.

Usage (``spark-submit`` or ``python -m``)::

    python -m linkrank.plans.jobs INPUT ITERATIONS OUTPUT [--partitions N] [--format compact|tuple]

INPUT is a plain or bzip2 N-Triples dump (file, folder or glob). The job
tokenises every line, builds the distinct link set, runs ITERATIONS ranking
rounds and writes one text line per ranked page to the folder OUTPUT, which
must not exist yet. ``--partitions`` splits the cached links into N parts by
source before the rounds (the result does not depend on N).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.graph import distinct_edges
from linkrank.operators.ranking import pagerank
from linkrank.operators.triples import dump_edges
from linkrank.sources.sinks import refuse_existing, write_ranks
from linkrank.sources.tables import read_text_dump


def rank_lines(
    lines: DataFrame,
    iterations: int,
    output_path: str | None = None,
    num_partitions: int | None = None,
    fmt: str = "compact",
    value_col: str = "value",
) -> DataFrame:
    """Rank the pages of dump ``lines``; optionally write the rank text folder.

    Returns the ``(url, rank)`` table of the last round.
    """
    if output_path is not None:
        refuse_existing(lines.sparkSession, output_path)
    links = distinct_edges(dump_edges(lines, value_col))
    ranks = pagerank(links, iterations, num_partitions=num_partitions)
    if output_path is not None:
        write_ranks(ranks, output_path, fmt)
    return ranks


def rank_file(
    spark: SparkSession,
    input_path: str,
    iterations: int,
    output_path: str,
    num_partitions: int | None = None,
    fmt: str = "compact",
) -> DataFrame:
    """Read a text dump, rank it and write the rank text folder."""
    return rank_lines(read_text_dump(spark, input_path), iterations, output_path, num_partitions, fmt)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(description="Rank the pages of an N-Triples link dump.")
    parser.add_argument("input")
    parser.add_argument("iterations", type=int)
    parser.add_argument("output")
    parser.add_argument("--partitions", type=int, default=None)
    parser.add_argument("--format", choices=("compact", "tuple"), default="compact")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("linkrank").getOrCreate()
    rank_file(spark, args.input, args.iterations, args.output, args.partitions, args.format)
    return 0


if __name__ == "__main__":
    sys.exit(main())
