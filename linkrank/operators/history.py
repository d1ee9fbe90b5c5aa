"""The history of every link as spans of time in which it was present.

Spans are stored by the day on which they ended, those still open in a part of their own,
and within a part in order of their start. Reading the links of one moment skips the
parts that ended before it, and the files that hold only later starts.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

STILL_OPEN = "9999-12-31"


def link_spans(links: DataFrame, changes: DataFrame) -> DataFrame:
    """``(src, dst, valid_from, valid_to)`` of distinct ``links`` and their ``changes``.

    Changes apply in order of event_ts, however late they came; of several at one moment
    the one with the greatest change_id counts, and actions other than add and remove are
    ignored. ``valid_from`` is NULL for links present before any change, ``valid_to`` for those
    still present. All steps share one shuffle and one sort by link and time.
    """
    start = links.select("src", "dst", F.lit(None).cast("timestamp").alias("event_ts"), F.lit(None).cast("bigint").alias("change_id"), F.lit("add").alias("action"))
    known = changes.where(F.col("action").isin("add", "remove"))
    events = start.unionByName(known.select("src", "dst", "event_ts", "change_id", "action"))
    in_order = Window.partitionBy("src", "dst").orderBy(F.asc_nulls_first("event_ts"), F.asc_nulls_first("change_id"))
    following = F.lead(F.struct("event_ts")).over(in_order)
    deciding = events.withColumn("following", following).where(
        F.col("following").isNull() | ~F.col("following.event_ts").eqNullSafe(F.col("event_ts"))
    )
    turns = deciding.withColumn("before", F.lag("action", 1, "remove").over(in_order)).where("action <> before")
    spans = turns.withColumn("valid_to", F.lead("event_ts").over(in_order)).where("action = 'add'")
    return spans.select("src", "dst", F.col("event_ts").alias("valid_from"), "valid_to")


def write_history(spans: DataFrame, path: str) -> None:
    """Write ``spans`` to the new folder ``path`` so that one moment can be read by itself."""
    ended = F.coalesce(F.to_date("valid_to"), F.lit(STILL_OPEN).cast("date"))
    parts = spans.withColumn("ended", ended).repartitionByRange("ended", "valid_from", "src", "dst")
    parts.sortWithinPartitions("ended", "valid_from").write.mode("errorifexists").partitionBy("ended").parquet(path)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """All spans written to ``path``."""
    return spark.read.parquet(path).select("src", "dst", "valid_from", "valid_to")


def links_as_of(spark: SparkSession, path: str, moment: datetime) -> DataFrame:
    """The ``(src, dst)`` links that were present at ``moment``."""
    at = F.lit(moment).cast("timestamp")
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= at)
    lasts = F.col("valid_to").isNull() | (F.col("valid_to") > at)
    return spark.read.parquet(path).where((F.col("ended") >= F.to_date(at)) & begun & lasts).select("src", "dst")
