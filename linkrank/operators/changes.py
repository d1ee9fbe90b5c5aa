"""Applying the live link-change feed to a link set.

A link's state is decided by its last change, ordered by ``(event_ts,
change_id)``: ``add`` makes it present, ``remove`` absent; links without
changes keep their dump state. Taking that maximum is associative, commutative
and idempotent, so changes can be merged in any order, in any batches, and
re-applied without effect. The merged table keeps the deciding change of
every touched link (removed links stay as tombstones), so a late, older
change never overrides a newer one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_CHANGE_TYPE = "struct<event_ts:timestamp,change_id:bigint,action:string>"


def change_key(changes: DataFrame) -> Column:
    """The ordering struct of a change: (event_ts, change_id, action)."""
    return F.struct("event_ts", "change_id", "action")


def base_link_table(links: DataFrame) -> DataFrame:
    """``(src, dst, last)`` rows of dump links, with no deciding change yet."""
    return links.select("src", "dst", F.lit(None).cast(LAST_CHANGE_TYPE).alias("last"))


def change_rows(changes: DataFrame) -> DataFrame:
    """``(src, dst, last)`` rows of raw changes (repeats are harmless)."""
    return changes.select("src", "dst", change_key(changes).alias("last"))


def merge_link_rows(*tables: DataFrame) -> DataFrame:
    """Merge ``(src, dst, last)`` tables: keep each link's newest change.

    One shuffle on the link with map-side partial maxima, so a link changed a
    huge number of times costs one partial row per map task.
    """
    union = tables[0]
    for t in tables[1:]:
        union = union.unionByName(t)
    return union.groupBy("src", "dst").agg(F.max("last").alias("last"))


def present_links(link_table: DataFrame) -> DataFrame:
    """``(src, dst, origin, last)`` of links present in a merged link table."""
    present = F.col("last").isNull() | (F.col("last.action") == "add")
    origin = F.when(F.col("last").isNull(), "dump").otherwise("change")
    return link_table.where(present).select("src", "dst", origin.alias("origin"), "last")


def out_degree_changes(before: DataFrame, batch: DataFrame) -> DataFrame:
    """``(src, out_degree)``: how many present links each page gains or loses through ``batch``.

    Both are link tables ``(src, dst, last)``, ``batch`` with one row per link. Of ``before``
    only the links named in ``batch`` are shuffled.
    """
    named = batch.select(F.col("src").alias("named_src"), F.col("dst").alias("named_dst"))
    same = F.col("src").eqNullSafe(F.col("named_src")) & F.col("dst").eqNullSafe(F.col("named_dst"))
    known = before.join(named, same, "left_semi").withColumn("known", F.lit(True))
    links = known.unionByName(batch.withColumn("known", F.lit(False))).groupBy("src", "dst").agg(
        F.max("known").alias("known"), F.max(F.when(F.col("known"), F.col("last"))).alias("old"), F.max("last").alias("new")
    )
    added = lambda last: F.coalesce(F.col(f"{last}.action") == "add", F.lit(False))
    was_present = F.col("known") & (F.col("old").isNull() | added("old"))
    gain = added("new").cast("long") - was_present.cast("long")
    return links.groupBy("src").agg(F.sum(gain).alias("out_degree")).where(F.col("out_degree") != 0)
