"""Short keys for pages, for jobs that go over the links of a graph many times.

A url takes some 60 bytes in every row that is moved, a key takes 8. A key is a hash of the
url. Should two urls ever share one, all are hashed anew in another way, so results are exact.
Pages that are known by numbers keep these as their keys.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.operators.topk import number_all
from linkrank.session import materialize


def page_key(url: str, attempt: int) -> Column:
    """The key of the text in column ``url``; each ``attempt`` gives other keys."""
    return F.xxhash64(F.lit(attempt), F.col(url))


def keyed_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``links`` (src, dst) with keys instead of urls, and ``(page, url)`` of every page they name."""
    numbers = {dict(links.dtypes)[end] for end in ("src", "dst")} == {"bigint"}
    for attempt in count():
        ends = [(F.col(end) if numbers else page_key(end, attempt)).alias(f"{end}_key") for end in ("src", "dst")]
        stored = materialize(links.select("src", "dst", *ends), "links")
        end = lambda name: F.struct(F.col(f"{name}_key").alias("page"), F.col(name).alias("url"))
        pages = materialize(stored.select(F.inline(F.array(end("src"), end("dst")))).distinct(), "pages")
        if numbers or pages.groupBy("page").count().where("count > 1").isEmpty():
            return stored.select(F.col("src_key").alias("src"), F.col("dst_key").alias("dst")), pages


def keyed_tables(*tables: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """``tables`` with keys instead of urls in their columns src and dst, and ``(page, url)`` of every page they name.

    The tables are read twice, so they should be written ones. A page has the same key in all of
    them; a missing url stays null.
    """
    key = lambda name, attempt: F.when(F.col(name).isNotNull(), page_key(name, attempt))
    end = lambda name, attempt: F.struct(key(name, attempt).alias("page"), F.col(name).alias("url"))
    for attempt in count():
        named = [t.select(F.inline(F.array(end("src", attempt), end("dst", attempt)))) for t in tables]
        pages = materialize(reduce(DataFrame.unionByName, named).where("url is not null").distinct(), "pages")
        if pages.groupBy("page").count().where("count > 1").isEmpty():
            return [t.withColumns({name: key(name, attempt) for name in ("src", "dst")}) for t in tables], pages


def numbered_links(links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Like ``keyed_links``, with keys that count up from 1 in order of url, so that they compare as urls do."""
    links, pages = keyed_links(links)
    pages = materialize(number_all(pages, [F.asc("url")], "number"), "numbered-pages")
    for end in ("src", "dst"):
        numbers = pages.select(F.col("page").alias(end), "number")
        links = links.join(numbers, end).drop(end).withColumnRenamed("number", end)
    return materialize(links.select("src", "dst"), "links"), pages.select(F.col("number").alias("page"), "url")


def with_urls(rows: DataFrame, pages: DataFrame, key: str = "url") -> DataFrame:
    """``rows`` with the url in column ``key`` instead of the page's key; null stays null."""
    return rows.withColumnRenamed(key, "page").join(pages.withColumnRenamed("url", key), "page", "left").drop("page")
