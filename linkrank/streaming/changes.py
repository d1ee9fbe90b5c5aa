"""Structured Streaming jobs over the live link-change feed.

The feed delivers some changes twice (exact copies with the same
``ingest_ts``), and files may arrive in any order. Each micro-batch therefore
keeps only changes that no other batch has stored, looking just at stored
changes from the same stretch of delivery times, and appends them to
``<root>/changes``. Jobs build their per-batch results (see
``linkrank.streaming.common``) from what was appended, so a change counts once
however late it comes, and a restart never applies it twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from linkrank.operators import changes as ch
from linkrank.operators.topk import top_k_per_group
from linkrank.sources.versions import add_version, newest_version
from linkrank.streaming.common import (
    read_batches,
    rows_to_merge,
    run_available,
    snapshot_if_due,
    utc_day,
    write_batch,
)

HOUR_MICROS = 3_600_000_000
# log2 of the HyperLogLog register count: 2^16 registers, about 0.4% standard error.
HLL_LG_K = 16

CHANGE_SCHEMA = (
    "change_id bigint, src string, dst string, predicate string, action string, "
    "event_ts timestamp, ingest_ts timestamp"
)
LINK_ROW_SCHEMA = "src string, dst string, last " + ch.LAST_CHANGE_TYPE
DEGREE_SCHEMA = "src string, out_degree bigint"
# Batches after which the link and degree tables are merged into a new snapshot.
SNAPSHOT_EVERY = 20


def first_deliveries(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The changes of ``batch`` that no other batch has stored, each once."""
    span = batch.agg(F.min("ingest_ts").alias("first"), F.max("ingest_ts").alias("last")).first()
    stored = read_batches(batch.sparkSession, f"{root}/changes", CHANGE_SCHEMA).where(
        (F.col("batch_id") != batch_id) & F.col("ingest_ts").between(span["first"], span["last"])
    )
    return batch.dropDuplicates(["change_id"]).join(stored.select("change_id"), "change_id", "left_anti")


def run_once_each(
    changes: DataFrame,
    root: str,
    handle: Callable[[DataFrame, int], None],
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Store each change once under ``root/changes`` and ``handle`` what every batch added."""

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(first_deliveries(batch, root, batch_id), f"{root}/changes", batch_id)
        added = batch.sparkSession.read.schema(CHANGE_SCHEMA).parquet(f"{root}/changes/batch_id={batch_id}")
        handle(added, batch_id)

    return run_available(changes, root, each, processing_time=processing_time)


# --- deduplicated change table -------------------------------------------------


def run_dedup(
    changes: DataFrame,
    root: str,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Append each change once to ``root/changes``."""
    return run_once_each(changes, root, lambda added, batch_id: None, processing_time)


def dedup_view(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, f"{root}/changes", CHANGE_SCHEMA).drop("batch_id")


# --- link state ----------------------------------------------------------------


def add_link_rows(batch: DataFrame, root: str, batch_id: int, snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Store the newest change of each link in ``batch`` under ``root/links``."""
    write_batch(ch.merge_link_rows(ch.change_rows(batch)), f"{root}/links", batch_id)
    snapshot_if_due(batch.sparkSession, root, "links", LINK_ROW_SCHEMA, ch.merge_link_rows, batch_id, snapshot_every)


def run_link_state(
    changes: DataFrame,
    root: str,
    processing_time: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery | None:
    """Fold each batch of changes into per-link newest-change rows under ``root/links``.

    The newest-change maximum is idempotent, so no dedup state is needed.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        add_link_rows(batch, root, batch_id, snapshot_every)

    return run_available(changes, root, handle, processing_time=processing_time)


def link_state_view(spark: SparkSession, root: str) -> DataFrame:
    """The merged ``(src, dst, last)`` link table."""
    return ch.merge_link_rows(rows_to_merge(spark, root, "links", LINK_ROW_SCHEMA))


def present_link_state(spark: SparkSession, root: str) -> DataFrame:
    """``(src, dst, change_id, event_ts)`` of links whose deciding change is an add."""
    return ch.present_links(link_state_view(spark, root)).select(
        "src", "dst", F.col("last.change_id").alias("change_id"), F.col("last.event_ts").alias("event_ts")
    )


def _sum_degrees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("src").agg(F.sum("out_degree").alias("out_degree")).where(F.col("out_degree") != 0)


def start_link_table(base_links: DataFrame, root: str) -> DataFrame:
    """Make ``base_links`` the first snapshot of ``root/links``, unless there is one already."""
    spark = base_links.sparkSession
    kept = newest_version(spark, root, "links")
    if kept is None:
        kept = add_version(ch.merge_link_rows(ch.base_link_table(base_links)), root, "links", version=-1)
    return kept[1]


def run_out_degree_live(
    base_links: DataFrame,
    changes: DataFrame,
    root: str,
    processing_time: str | None = None,
    snapshot_every: int = SNAPSHOT_EVERY,
) -> StreamingQuery | None:
    """Keep the links under ``root/links`` and each page's out-degree under ``root/degrees``.

    Both start from the dump's links on the first run; a restart keeps them and resumes
    the change stream from its checkpoint. A batch adds what it changes of the degrees,
    found by looking up the earlier state of just the links it names, so a batch that
    is run again finds the same.
    """
    spark = changes.sparkSession
    links = start_link_table(base_links, root)
    if newest_version(spark, root, "degrees") is None:
        add_version(links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")), root, "degrees", version=-1)

    def handle(batch: DataFrame, batch_id: int) -> None:
        own = batch.sparkSession
        add_link_rows(batch, root, batch_id, snapshot_every)
        added = own.read.schema(LINK_ROW_SCHEMA).parquet(f"{root}/links/batch_id={batch_id}")
        before = rows_to_merge(own, root, "links", LINK_ROW_SCHEMA, before=batch_id)
        write_batch(ch.out_degree_changes(before, added), f"{root}/degrees", batch_id)
        snapshot_if_due(own, root, "degrees", DEGREE_SCHEMA, _sum_degrees, batch_id, snapshot_every)

    return run_available(changes, root, handle, processing_time=processing_time)


def out_degree_view(spark: SparkSession, root: str) -> DataFrame:
    """``(src, out_degree)`` of pages with present links, read from the degree table alone."""
    return _sum_degrees(rows_to_merge(spark, root, "degrees", DEGREE_SCHEMA))


# --- hourly counts -------------------------------------------------------------


def hour_start(ts: str) -> F.Column:
    """Start of the UTC hour holding ``ts``."""
    return F.timestamp_micros(F.floor(F.unix_micros(F.col(ts)) / HOUR_MICROS) * HOUR_MICROS)


def run_hourly_counts(
    changes: DataFrame,
    root: str,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Count each change once in the hour of its event time, batch by batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy(hour_start("event_ts").alias("window_start"), "action").agg(
            F.count(F.lit(1)).alias("n")
        )
        write_batch(counts, f"{root}/hourly", batch_id)

    return run_once_each(changes, root, handle, processing_time)


def hourly_view(spark: SparkSession, root: str) -> DataFrame:
    log = read_batches(spark, f"{root}/hourly", "window_start timestamp, action string, n bigint")
    return log.groupBy("window_start", "action").agg(F.sum("n").alias("n_changes"))


# --- late changes --------------------------------------------------------------


def delay_seconds() -> F.Column:
    return (F.unix_micros("ingest_ts") - F.unix_micros("event_ts")) / 1e6


def run_late_routing(
    changes: DataFrame,
    root: str,
    max_delay_seconds: float = 3600.0,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Route changes delivered over an hour after they happened to ``root/late``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("delay_seconds", delay_seconds())
        late = tagged.where(F.col("delay_seconds") > max_delay_seconds)
        on_time = tagged.where(F.col("delay_seconds") <= max_delay_seconds)
        write_batch(late.select("change_id", "src", "dst", "event_ts", "ingest_ts", "delay_seconds"), f"{root}/late", batch_id)
        write_batch(on_time.drop("delay_seconds"), f"{root}/on_time", batch_id)

    return run_once_each(changes, root, handle, processing_time)


def late_view(spark: SparkSession, root: str) -> DataFrame:
    schema = "change_id bigint, src string, dst string, event_ts timestamp, ingest_ts timestamp, delay_seconds double"
    return read_batches(spark, f"{root}/late", schema).drop("batch_id")


# --- daily leaderboard ---------------------------------------------------------


def run_daily_adds(
    changes: DataFrame,
    root: str,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Count distinct add changes per UTC day and target, batch by batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        adds = batch.where(F.col("action") == "add").groupBy(utc_day("event_ts").alias("day"), "dst").agg(
            F.count(F.lit(1)).alias("n")
        )
        write_batch(adds, f"{root}/daily_adds", batch_id)

    return run_once_each(changes, root, handle, processing_time)


def daily_leaders_view(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    log = read_batches(spark, f"{root}/daily_adds", "day date, dst string, n bigint")
    totals = log.groupBy("day", "dst").agg(F.sum("n").alias("n_adds"))
    return top_k_per_group(totals, ["day"], [F.desc("n_adds"), F.asc("dst")], k).select(
        "day", "position", "dst", "n_adds"
    )


# --- validation ----------------------------------------------------------------


def change_status(changes: DataFrame) -> F.Column:
    """First failing check of a change, or 'ok'."""

    def bad_url(c: str) -> F.Column:
        col = F.col(c)
        return ~(col.startswith("<") & col.endswith(">")) | col.rlike(r"[ \t\n\r\x0B\f]")

    return (
        F.when(bad_url("src") | bad_url("dst"), "bad_url")
        .when(~F.coalesce(F.col("action").isin("add", "remove"), F.lit(False)), "bad_action")
        .when(F.col("ingest_ts") < F.col("event_ts"), "clock")
        .when(F.col("predicate").isNull(), "no_predicate")
        .otherwise("ok")
    )


def run_validation(
    changes: DataFrame,
    root: str,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Quarantine failing changes under ``root/quarantine``; pass ok ones to ``root/clean`` and the link state."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("status", change_status(batch))
        ok = tagged.where(F.col("status") == "ok").drop("status")
        write_batch(tagged.where(F.col("status") != "ok"), f"{root}/quarantine", batch_id)
        write_batch(ok, f"{root}/clean", batch_id)
        add_link_rows(ok, root, batch_id)

    return run_once_each(changes, root, handle, processing_time)


def validation_view(spark: SparkSession, root: str) -> DataFrame:
    bad = read_batches(spark, f"{root}/quarantine", CHANGE_SCHEMA + ", status string").select("change_id", "status")
    ok = read_batches(spark, f"{root}/clean", CHANGE_SCHEMA).select("change_id", F.lit("ok").alias("status"))
    return bad.unionByName(ok)


# --- approximate distinct pages per day ----------------------------------------


def run_daily_page_sketches(
    changes: DataFrame,
    root: str,
    lg_k: int = HLL_LG_K,
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """One mergeable HyperLogLog sketch of changed source pages per UTC day and batch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sketches = batch.groupBy(utc_day("event_ts").alias("day")).agg(F.hll_sketch_agg("src", lg_k).alias("sketch"))
        write_batch(sketches, f"{root}/daily_pages", batch_id)

    return run_available(changes, root, handle, processing_time=processing_time)


def daily_pages_view(spark: SparkSession, root: str) -> DataFrame:
    log = read_batches(spark, f"{root}/daily_pages", "day date, sketch binary")
    return log.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double").alias("n_pages")
    )
