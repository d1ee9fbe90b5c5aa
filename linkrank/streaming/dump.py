"""Ranking a link dump whose lines arrive over time.

Each micro-batch adds its distinct links to ``root/edges`` (one folder per
batch, overwritten on replay). The distinct union of all links received so far
is ranked once a run has taken in all available lines, or after every batch of
a run that goes on. Each ranking is a new version of table ``ranks``, so readers
see the last complete one at any time. A restart resumes after the last
committed batch, so no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from linkrank.operators.graph import distinct_edges
from linkrank.operators.ranking import pagerank
from linkrank.operators.triples import dump_edges
from linkrank.sources.versions import add_version, newest_version
from linkrank.streaming.common import read_batches, run_available, write_batch


def run_streamed_ranking(
    lines: DataFrame,
    root: str,
    iterations: int = 3,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    spark = lines.sparkSession

    def rank() -> None:
        links = read_batches(spark, f"{root}/edges", "src string, dst string").select("src", "dst").distinct()
        add_version(pagerank(links, iterations), root, "ranks")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(distinct_edges(dump_edges(batch)), f"{root}/edges", batch_id)
        if processing_time is not None:
            rank()

    query = run_available(lines.select("value"), root, handle, processing_time=processing_time)
    if query is None:
        rank()
    return query


def ranks_view(spark: SparkSession, root: str) -> DataFrame:
    """The newest complete rank table (empty before the first one)."""
    newest = newest_version(spark, root, "ranks")
    return spark.createDataFrame([], "url string, rank double") if newest is None else newest[1]
