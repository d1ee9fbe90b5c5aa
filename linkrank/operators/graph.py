"""Link-graph views over ``(src, dst)`` link rows.

All aggregates here are decomposable (count, min, max, sum), so Spark combines
them map-side before the shuffle; a hot page that receives a third of all
links costs one partial row per map task, not a third of the data in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.quoting import preview_line
from linkrank.operators.topk import top_k


def distinct_edges(edges: DataFrame) -> DataFrame:
    """The link set: one row per distinct ``(src, dst)``, predicate ignored."""
    return edges.select("src", "dst").distinct()


def adjacency(links: DataFrame) -> DataFrame:
    """One neighbour list per source, sorted in code-point order.

    ``links`` must already be distinct; the list of a source holds all of its
    targets in one row, which is what the adjacency-list format asks for.
    """
    return links.groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))


def out_degree(links: DataFrame) -> DataFrame:
    """``(src, out_degree)``: distinct targets per source of a distinct link set."""
    return links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))


def in_degree(links: DataFrame) -> DataFrame:
    """``(dst, in_degree)``: distinct sources per target of a distinct link set."""
    return links.groupBy("dst").agg(F.count(F.lit(1)).alias("in_degree"))


def degree_distribution(links: DataFrame) -> DataFrame:
    """``(kind, degree, n_vertices)`` histograms of out- and in-degrees."""
    outs = out_degree(links).select(F.lit("out").alias("kind"), F.col("out_degree").alias("degree"))
    ins = in_degree(links).select(F.lit("in").alias("kind"), F.col("in_degree").alias("degree"))
    return (
        outs.unionByName(ins)
        .groupBy("kind", "degree")
        .agg(F.count(F.lit(1)).alias("n_vertices"))
    )


def page_degrees(links: DataFrame) -> DataFrame:
    """``(url, out_degree, in_degree)`` of every page a distinct link set names, in one grouping."""

    def end(url: str, out: int, into: int) -> Column:
        return F.struct(F.col(url).alias("url"), F.lit(out).alias("out"), F.lit(into).alias("into"))

    ends = links.select(F.inline(F.array(end("src", 1, 0), end("dst", 0, 1))))
    return ends.groupBy("url").agg(F.sum("out").alias("out_degree"), F.sum("into").alias("in_degree"))


def dangling_vertices(links: DataFrame) -> DataFrame:
    """Targets that are never a source: ``(url, in_degree)``."""
    return page_degrees(links).where("out_degree = 0").select("url", "in_degree")


def unreferenced_sources(links: DataFrame) -> DataFrame:
    """Sources that are never a target: ``(url, out_degree)``."""
    return page_degrees(links).where("in_degree = 0").select("url", "out_degree")


def self_loops(links: DataFrame) -> DataFrame:
    """Pages linking to themselves, with their out-degree (loop included)."""
    looped = F.max(F.col("src") == F.col("dst")).alias("looped")
    pages = links.groupBy(F.col("src").alias("url")).agg(F.count(F.lit(1)).alias("out_degree"), looped)
    return pages.where("looped").select("url", "out_degree")


def reciprocal_links(links: DataFrame) -> DataFrame:
    """Unordered pairs of different pages linking both ways, ``url_a < url_b``.

    A distinct link set holds at most two links per pair, so no group is large.
    """
    pair = [F.least("src", "dst").alias("url_a"), F.greatest("src", "dst").alias("url_b")]
    return links.where("src <> dst").groupBy(*pair).agg(F.count(F.lit(1)).alias("n")).where("n = 2").drop("n")


def pages_ranked_after(links: DataFrame, rounds: int) -> DataFrame:
    """``url`` of the pages that hold a rank after ``rounds`` rounds, found without ranks."""
    ranked = links.select(F.col("src").alias("url")).distinct()
    for _ in range(rounds):
        ranked = links.join(ranked.withColumnRenamed("url", "src"), "src", "left_semi").select(F.col("dst").alias("url")).distinct()
    return ranked


def repeated_edges(parsed_triples: DataFrame) -> DataFrame:
    """Links stated by two or more lines, with line and distinct-predicate counts."""
    per_predicate = parsed_triples.groupBy(
        F.col("subject").alias("src"), F.col("object").alias("dst"), "predicate"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        per_predicate.groupBy("src", "dst")
        .agg(F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_predicates"))
        .where(F.col("n_lines") >= 2)
    )


def top_out_degree(links: DataFrame, k: int | None = 10) -> DataFrame:
    """``(position, src, out_degree)`` for the ``k`` sources with most targets."""
    ranked = top_k(out_degree(links), [F.desc("out_degree"), F.asc("src")], k)
    return ranked.select("position", "src", "out_degree")


def top_in_degree(links: DataFrame, k: int | None = 20) -> DataFrame:
    """``(position, url, in_degree)`` for the ``k`` most-linked targets."""
    ranked = top_k(
        in_degree(links).withColumnRenamed("dst", "url"), [F.desc("in_degree"), F.asc("url")], k
    )
    return ranked.select("position", "url", "in_degree")


def sampled_top_targets(edges: DataFrame, n_rows: int, k: int = 20, sample: int = 4_000_000) -> DataFrame:
    """``(position, url, in_degree_estimate)``: about the ``k`` most-linked targets, in one pass over link rows.

    Of the ``n_rows`` rows of ``edges``, repeats included, those whose link has a low hash are
    kept, about ``sample`` of them. As equal links have equal hashes, this is a fair sample of
    the distinct links, however often each is stated. Only it is shuffled. With 4 million
    rows an in-degree is off by more than a thousandth of all links less than once in a
    million times; smaller inputs are counted in full.
    """
    share = min(1.0, sample / max(n_rows, 1))
    low = edges.where(F.pmod(F.xxhash64("src", "dst"), F.lit(2**40)) < int(share * 2**40))
    scaled = F.round(F.col("in_degree") / share).cast("bigint")
    return top_in_degree(distinct_edges(low), k).select("position", "url", scaled.alias("in_degree_estimate"))


def preview_ranks(ranks: DataFrame, n: int = 100) -> DataFrame:
    """``(url, rank, line)``: the first ``n`` ranks by url with a printable line."""
    first = ranks.orderBy("url").limit(n)
    return first.select("url", "rank", preview_line(F.col("url"), F.col("rank")).alias("line"))
