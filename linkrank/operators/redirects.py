"""Resolving redirects between pages, and the links that remain between final pages.

Chains are followed by pointer jumping: in each round every page looks up the page it has
reached so far and moves on to where that one has got, which doubles the steps taken. A
chain of a million redirects takes twenty rounds. Pages that never arrive lead into a
cycle; they carry along the smallest url passed, until that covers the whole cycle.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import materialize, materialize_observed, work_dir


def next_pages(triples: DataFrame, predicate: str) -> DataFrame:
    """``(url, next)``: the smallest other page that each page redirects to."""
    redirects = triples.where((F.col("predicate") == predicate) & (F.col("subject") != F.col("object")))
    return redirects.groupBy(F.col("subject").alias("url")).agg(F.min("object").alias("next"))


def _jump(state: DataFrame, low: bool = False) -> DataFrame:
    """One round of doubling; ``moved`` tells whether the page reached so far redirects further."""
    there = state.select(F.col("url").alias("at"), F.col("next").alias("further"), *(["low"] if low else []))
    step = state.withColumnRenamed("low", "own_low").join(there, F.col("next") == F.col("at"), "left")
    lowest = [F.least("own_low", "low").alias("low")] if low else []
    return step.select("url", F.coalesce("further", "next").alias("next"), *lowest, F.col("at").isNotNull().alias("moved"))


def final_pages(next_page: DataFrame) -> DataFrame:
    """``(url, final)`` for every page of ``next_page`` (url, next; one row per url).

    A chain ends at the page without a next one; a cycle, and what leads into it, at the
    cycle's smallest url.
    """
    root = work_dir(next_page.sparkSession, "redirects")
    first = materialize(next_page, "next", f"{root}/next")
    moving = F.count_if("moved").alias("n")
    state, before = first, None
    for k in count(1):
        state, seen = materialize_observed(_jump(state), f"{root}/jump={k}", moving)
        # Chains of any length between the last two distances would have arrived by now.
        if seen["n"] in (0, before):
            break
        before = seen["n"]
    settled = state.where("not moved").select("url", F.col("next").alias("final"))
    if seen["n"] == 0:
        return settled
    # Each of the remaining pages leads into a cycle that has no more pages than remain.
    lasting = first.join(state.where("moved").select("url"), "url", "left_semi").withColumn("low", F.col("next"))
    for k in range(seen["n"].bit_length()):
        lasting = materialize(_jump(lasting, low=True).drop("moved"), "cycles", f"{root}/cycle={k}")
    # The page reached is on the cycle, and its own way has led around it.
    around = lasting.select(F.col("url").alias("next"), F.col("low").alias("final"))
    return settled.unionByName(lasting.select("url", "next").join(around, "next").select("url", "final"))


def links_between_final_pages(triples: DataFrame, predicate: str) -> DataFrame:
    """The distinct ``(src, dst)`` links of ``triples``, each end replaced by its final page.

    Triples with the given ``predicate`` are redirects and no links.
    """
    final = materialize(final_pages(next_pages(triples, predicate)), "final-pages")
    links = triples.where(F.col("predicate") != predicate).select(F.col("subject").alias("src"), F.col("object").alias("dst"))
    for end in ("src", "dst"):
        ends = final.select(F.col("url").alias("old"), F.col("final"))
        links = links.join(ends, F.col(end) == F.col("old"), "left").withColumn(end, F.coalesce("final", end)).select("src", "dst")
    return links.distinct()
