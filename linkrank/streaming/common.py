"""Running a stream to completion with per-batch, replay-safe output folders.

Each micro-batch writes its result to ``<table>/batch_id=<n>``, overwriting
that folder if the batch is replayed after a failure, so the tables hold
every batch exactly once. Readers combine the batch folders with an
associative aggregate (max, min, sum or a sketch union). Tables that live long
are merged into a snapshot now and then, so that readers open the newest
snapshot and the batches after it, however many came before. The stream's
progress lives in ``<root>/_checkpoint``: running the same job again on the
same root resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F

from linkrank.sources.versions import add_version, newest_version


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replays overwrite it)."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")


def ensure_table(spark, table_path: str, schema: str) -> None:
    """Create an empty ``batch_id=-1`` folder holding ``schema`` unless one exists.

    Save mode ``ignore`` writes only when the folder is missing, so readers
    always find the table, even before the first batch, without probing.
    """
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{table_path}/batch_id=-1")


def read_batches(spark, table_path: str, schema: str) -> DataFrame:
    """All batch folders of a table (just the empty one before the first batch)."""
    ensure_table(spark, table_path, schema)
    return spark.read.parquet(table_path)


def rows_to_merge(spark, root: str, table: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest snapshot of ``<root>/<table>`` and the rows of all batches after it.

    Batches from number ``before`` on are left out. Older batches are not opened.
    """
    snapshot = newest_version(spark, root, table)
    later = read_batches(spark, f"{root}/{table}", schema)
    if snapshot is not None:
        later = later.where(F.col("batch_id") > snapshot[0])
    if before is not None:
        later = later.where(F.col("batch_id") < before)
    later = later.drop("batch_id")
    return later if snapshot is None else snapshot[1].unionByName(later)


def snapshot_if_due(
    spark, root: str, table: str, schema: str, merge: Callable[[DataFrame], DataFrame], batch_id: int, every: int
) -> None:
    """Merge the batches before ``batch_id`` into a new snapshot if it would hold ``every`` more.

    A snapshot's version is the last batch in it. The current batch stays out, since
    it is run again if the stream stops before it is committed.
    """
    newest = newest_version(spark, root, table)
    if batch_id - 1 - (-1 if newest is None else newest[0]) >= every:
        add_version(merge(rows_to_merge(spark, root, table, schema, batch_id)), root, table, batch_id - 1)


def run_available(
    stream: DataFrame,
    root: str,
    handle: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    processing_time: str | None = None,
) -> StreamingQuery | None:
    """Run ``handle`` on each micro-batch of ``stream``.

    By default everything available now is processed and the call returns when
    done. With ``processing_time`` (for example ``"1 minute"``) the query keeps
    running on that trigger and is returned to the caller, which owns it.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(handle)
        .option("checkpointLocation", f"{root}/_checkpoint")
    )
    if processing_time is not None:
        return writer.trigger(processingTime=processing_time).start()
    writer.trigger(availableNow=True).start().awaitTermination()
    return None


def utc_day(ts: str) -> F.Column:
    """UTC calendar day of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / 86_400_000_000).cast("int"))
