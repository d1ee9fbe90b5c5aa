"""The ranking benchmark from start to report: timed jobs that leave files, and what the files say."""

from __future__ import annotations

from time import perf_counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.ranktext import file_name
from linkrank.operators.rankfiles import best_per_run, parsed_run_lines
from linkrank.operators.runlog import parse_run_log
from linkrank.plans.dump import dump_lines
from linkrank.plans.jobs import rank_lines
from linkrank.session import work_dir
from linkrank.sources.tables import TEXT_LINE_SCHEMA, scan_run_outputs

# Each run's name, line format and number of parts that its links are split into.
RUNS = {
    "linkrank_rdd-0": ("tuple", None),
    "linkrank_df-0": ("compact", None),
    "linkrank_df_split-0": ("compact", 16),
}


def run_benchmark(lines: DataFrame, root: str, rounds: int = 3) -> None:
    """Rank the pages of dump ``lines`` once per run of ``RUNS``.

    Each run writes its ranks to ``<root>/out/<run>``, and then its name and the seconds it
    took, writing included, to the log ``<root>/log``. A run that fails leaves no log line.
    """
    spark = lines.sparkSession
    for run, (fmt, parts) in RUNS.items():
        begin = perf_counter()
        rank_lines(lines, rounds, f"{root}/out/{run}", num_partitions=parts, fmt=fmt)
        entry = f"('{run}', {perf_counter() - begin:.3f})"
        spark.createDataFrame([(entry,)], TEXT_LINE_SCHEMA).coalesce(1).write.mode("append").text(f"{root}/log")


def report_benchmark(spark: SparkSession, root: str) -> DataFrame:
    """``(run, url, rank, n_ranked, seconds)`` per logged run, from the files under ``root`` alone.

    ``url`` is the run's best page; it and ``rank`` are NULL if the run's folder holds no rank.
    """
    lines = scan_run_outputs(spark, f"{root}/out").withColumn("run", file_name("run"))
    best = best_per_run(lines)
    ranked = parsed_run_lines(lines).groupBy("run").agg(F.count("rank").alias("n_ranked"))
    log = parse_run_log(spark.read.schema(TEXT_LINE_SCHEMA).text(f"{root}/log")).withColumnRenamed("process", "run")
    return log.join(best, "run", "left").join(ranked, "run", "left").select(
        "run", "url", "rank", F.coalesce("n_ranked", F.lit(0)).alias("n_ranked"), "seconds"
    )


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the benchmark over the whole dump and report on it."""
    root = work_dir(spark, "benchmark")
    run_benchmark(dump_lines(spark, data_dir), root)
    return report_benchmark(spark, root)
