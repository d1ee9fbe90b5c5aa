"""The large-scale structure of a link graph: its core, what leads there, and what it leads to.

Two pages belong to the same strong part if links lead from each to the other. The core is
the largest strong part. It is nearly always the one around the best-linked page, so that
one is searched first, forwards and backwards. Among the other pages, those that can't be
on a circle of links are trimmed away; as long as as many remain as the core has, their
strong parts are found, too, all at once.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.algorithms import levels_from
from linkrank.operators.graph import page_degrees
from linkrank.operators.page_keys import keyed_links
from linkrank.session import materialize, materialize_observed, work_dir

def rows() -> Column:
    """The number of rows, as ``n``."""
    return F.count(F.lit(1)).alias("n")


def search(steps: DataFrame, starts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """All ``(*keys, url)`` reached from ``starts`` over ``steps`` (*keys, url, next), breadth first.

    A step is taken only by searches with the same keys. Each level is one job, which joins
    the pages found last to the steps.
    """
    spark = steps.sparkSession
    root = work_dir(spark, name)
    last = materialize(starts.select(*keys, "url"), name, f"{root}/level=0")
    for k in count(1):
        seen = spark.read.parquet(root).select(*keys, "url")
        found = steps.join(last, [*keys, "url"]).select(*keys, F.col("next").alias("url")).distinct()
        last, metrics = materialize_observed(found.join(seen, [*keys, "url"], "left_anti"), f"{root}/level={k}", rows())
        if metrics["n"] == 0:
            return spark.read.parquet(root).select(*keys, "url")


def reach_both_ways(links: DataFrame, start: int) -> DataFrame:
    """``(url, from_start, to_start)`` of all pages with a path from or to ``start``."""
    backwards = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    found = [
        levels_from(steps, start).select(F.col("page").alias("url"), F.lit(True).alias(way))
        for steps, way in ((links, "from_start"), (backwards, "to_start"))
    ]
    return found[0].join(found[1], "url", "full_outer").na.fill(False)


def _trim(links: DataFrame, enough: int) -> tuple[DataFrame, int]:
    """Drop links of pages without links in or out, again and again.

    Returns the links left and the number of their pages. It stops early if fewer than
    ``enough`` pages remain.
    """
    before = None
    while True:
        passed = page_degrees(links).where("in_degree > 0 and out_degree > 0").select("url")
        passed, seen = materialize_observed(passed, work_dir(links.sparkSession, "trimmed"), rows())
        if seen["n"] == before or seen["n"] < enough:
            return links, seen["n"]
        before = seen["n"]
        for end in ("src", "dst"):
            links = links.join(passed.withColumnRenamed("url", end), end, "left_semi")
        links = materialize(links, "trimmed-links")


def _smallest_origins(links: DataFrame) -> DataFrame:
    """``(url, origin)``: the smallest key of a page from which links lead to each page, itself included."""
    root = work_dir(links.sparkSession, "origins")
    pages = links.select(F.explode(F.array("src", "dst")).alias("url")).distinct()
    origins = materialize(pages.withColumn("origin", F.col("url")), "origins", f"{root}/round=0")
    for k in count(1):
        passed = links.join(origins, F.col("src") == F.col("url")).select(F.col("dst").alias("url"), "origin", F.lit(None).cast("long").alias("own"))
        both = origins.withColumn("own", F.col("origin")).unionByName(passed)
        lowest = both.groupBy("url").agg(F.min("origin").alias("origin"), F.min("own").alias("own"))
        origins, seen = materialize_observed(
            lowest, f"{root}/round={k}", F.count_if(F.col("origin") != F.col("own")).alias("n"), columns=["url", "origin"]
        )
        if seen["n"] == 0:
            return origins


def _between(links: DataFrame, groups: DataFrame, group: str) -> DataFrame:
    """The links between two pages of the same group, with the group."""
    of = lambda end: groups.select(F.col("url").alias(end), F.col(group).alias(f"{end}_group"))
    joined = links.join(of("src"), "src").join(of("dst"), "dst")
    return joined.where("src_group = dst_group").select("src", "dst", F.col("src_group").alias(group))


def largest_part(links: DataFrame, names: DataFrame, size: int, smallest: str) -> tuple[int, str]:
    """Size and smallest url of the largest strong part, given those of the best part known.

    ``links`` are those between all other pages, and ``names`` holds the urls of their keys. Of equally large parts the one with the
    smallest url wins.
    """
    while True:
        links, n = _trim(links, size)
        if n < size or n == 0:
            return size, smallest
        # A part never crosses the border between pages of different origins. Each origin
        # lies in a part of its own, whose pages all lead back to it.
        inner = materialize(_between(links, _smallest_origins(links), "origin"), "inner-links")
        back = inner.select("origin", F.col("dst").alias("url"), F.col("src").alias("next"))
        starts = inner.select("origin", F.col("origin").alias("url")).distinct()
        parts = search(back, starts, ["origin"], "parts")
        named = parts.select("origin", F.col("url").alias("page")).join(names, "page")
        best = named.groupBy("origin").agg(rows(), F.min("url").alias("smallest")).orderBy(F.desc("n"), "smallest").first()
        if best is not None and (-best["n"], best["smallest"]) < (-size, smallest):
            size, smallest = best["n"], best["smallest"]
        links = inner.select("src", "dst")
        for end in ("src", "dst"):
            links = links.join(parts.select(F.col("url").alias(end)), end, "left_anti")
        links = materialize(links, "other-links")


def bow_tie_regions(links: DataFrame) -> DataFrame:
    """``(url, region)`` of every page of a distinct link set: core, in, out or other.

    ``in`` pages have a path to the core, ``out`` pages one from it. Of equally large strong
    parts the one with the smallest url is the core. A search takes one job per link step,
    so very long chains of pages take long.
    """
    links, names = keyed_links(links)
    pages = materialize(page_degrees(links), "pages")
    first = pages.orderBy(F.desc(F.col("in_degree") * F.col("out_degree")), "url").first()
    if first is None:
        return names.select("url", F.lit("other").alias("region"))
    reached = materialize(reach_both_ways(links, first["url"]), "reached")
    core = reached.where("from_start and to_start").withColumnRenamed("url", "page").join(names, "page").agg(rows(), F.min("url").alias("smallest")).first()
    groups = pages.join(reached, "url", "left").select(
        "url", F.coalesce(F.when(F.col("from_start"), "out").when(F.col("to_start"), "in"), F.lit("other")).alias("side"),
        F.coalesce(F.col("from_start") & F.col("to_start"), F.lit(False)).alias("in_core"),
    )
    # Any other strong part lies on one side of this one.
    others = _between(links.where("src <> dst"), groups.where("not in_core"), "side").select("src", "dst")
    size, smallest = largest_part(materialize(others, "other-links"), names, core["n"], core["smallest"])
    if size == 1:
        smallest = names.agg(F.min("url")).first()[0]  # no two pages reach each other
    if smallest != core["smallest"]:
        reached = reach_both_ways(links, names.where(F.col("url") == smallest).first()["page"])
    region = F.when(F.col("from_start") & F.col("to_start"), "core").when(F.col("to_start"), "in").when(F.col("from_start"), "out")
    return names.join(reached.withColumnRenamed("url", "page"), "page", "left").select("url", F.coalesce(region, F.lit("other")).alias("region"))
