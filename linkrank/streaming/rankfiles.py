"""Keeping each run's best rank current while rank text lines stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from linkrank.functions.ranktext import can_win
from linkrank.operators.rankfiles import parsed_run_lines
from linkrank.streaming.common import read_batches, run_available, write_batch

BEST_TYPE = "struct<neg:double,url:string>"


def run_best_per_run(
    rank_lines: DataFrame,
    root: str,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Per batch, each run's best candidate (or NULL) under ``root/best``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parsed_run_lines(batch)
        cand = F.when(
            ~F.col("blank") & can_win(F.col("rank")), F.struct((-F.col("rank")).alias("neg"), "url")
        )
        write_batch(parsed.groupBy("run").agg(F.min(cand).alias("best")), f"{root}/best", batch_id)

    return run_available(rank_lines, root, handle, processing_time=processing_time)


def best_view(spark: SparkSession, root: str) -> DataFrame:
    log = read_batches(spark, f"{root}/best", "run string, best " + BEST_TYPE)
    best = log.groupBy("run").agg(F.min("best").alias("b"))
    return best.select("run", F.col("b.url").alias("url"), (-F.col("b.neg")).alias("rank"))
