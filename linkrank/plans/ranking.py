"""Ranking jobs over the link-dump lines table (``triple_lines``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants restate the result in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import graph
from linkrank.operators.ranking import build_rank_graph, initial_ranks, pagerank, rank_round, rank_rounds, top_contributors
from linkrank.operators.redirects import links_between_final_pages
from linkrank.operators.titles import title_words, write_index
from linkrank.operators.topk import top_k
from linkrank.operators.triples import triples
from linkrank.plans.dump import dump_lines, links_of, stored_links
from linkrank.plans.rankfiles import RESOURCE_PREFIX
from linkrank.plans.jobs import rank_lines
from linkrank.plans.sql import TRIPLES_CTE, rank_ctes, ranked_sql
from linkrank.session import materialize, materialize_observed, work_dir
from linkrank.sources.sinks import with_rank_lines, write_lines


def ranks_compact_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The table-mode job: three rounds over every dump line, written as compact text."""
    out = output_path or work_dir(spark, "ranks-compact")
    return rank_lines(dump_lines(spark, data_dir), 3, out, fmt="compact")


def ranks_tuple_job(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """The row-at-a-time job's output: three rounds, written as Python-tuple text."""
    out = output_path or work_dir(spark, "ranks-tuple")
    return rank_lines(dump_lines(spark, data_dir), 3, out, fmt="tuple")


def ranks_partitioned_job(
    spark: SparkSession, data_dir: str, output_path: str | None = None, num_partitions: int = 16
) -> DataFrame:
    """The partitioned job: links split into 16 parts by source before the rounds."""
    out = output_path or work_dir(spark, "ranks-partitioned")
    return rank_lines(dump_lines(spark, data_dir), 3, out, num_partitions=num_partitions, fmt="compact")


RANK_LINKS_SQL = ranked_sql(3)


def three_round_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    return pagerank(links_of(spark, data_dir), 3)


def ten_round_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranking rule run for ten rounds."""
    return pagerank(links_of(spark, data_dir), 10)


PAGERANK_ROUNDS_SQL = ranked_sql(10)


def survivors_by_round(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Per round 0..rounds: ranked pages, total rank and largest rank.

    Every round is written; its statistics are observed during that write.
    """
    g = build_rank_graph(links_of(spark, data_dir))
    root = work_dir(spark, "survivors")
    metrics = (
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("rank"), F.lit(0.0)).alias("total"),
        F.max("rank").alias("top"),
    )
    try:
        ranks, seen = materialize_observed(initial_ranks(g), f"{root}/round=0", *metrics)
        rows = [(0, seen["n"], float(seen["total"]), seen["top"])]
        for k in range(1, rounds + 1):
            ranks, seen = materialize_observed(rank_round(g, ranks), f"{root}/round={k}", *metrics)
            rows.append((k, seen["n"], float(seen["total"]), seen["top"]))
    finally:
        g.unpersist()
    return spark.createDataFrame(rows, "round int, n_ranked bigint, total_rank double, max_rank double")


RANK_SURVIVORS_BY_ROUND_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(10)}
""" + "\nUNION ALL\n".join(
    f"SELECT {k}::INTEGER AS round, count(*) AS n_ranked, coalesce(sum(rank), 0)::DOUBLE AS total_rank, "
    f"max(rank) AS max_rank FROM r{k}"
    for k in range(11)
)


def first_round_preview(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """One round over the whole dump; the first ``n`` ranked urls with a printable line."""
    return graph.preview_ranks(pagerank(links_of(spark, data_dir), 1), n)


EXPLORE_ONE_ITERATION_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(1)}
SELECT url, rank, url || ' has rank: ' || CAST(rank AS VARCHAR) || '.' AS line
FROM r1 ORDER BY url LIMIT 100"""


def best_ranked_pages(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` best pages after three rounds: ``(position, url, rank)``."""
    r3 = pagerank(links_of(spark, data_dir), 3)
    return top_k(r3, [F.desc("rank"), F.asc("url")], k).select("position", "url", "rank")


TOP_RANKED_URLS_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(3)}
SELECT CAST(row_number() OVER (ORDER BY rank DESC, url) AS INTEGER) AS position, url, rank
FROM r3 ORDER BY rank DESC, url LIMIT 100"""


def rank_beside_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-round rank of each ranked page with its in- and out-degree."""
    links = stored_links(spark, data_dir)
    r3 = pagerank(links, 3, stored=True)
    ind = graph.in_degree(links).withColumnRenamed("dst", "url")
    outd = graph.out_degree(links).withColumnRenamed("src", "url")
    return (
        r3.join(ind, "url", "left")
        .join(outd, "url", "left")
        .select(
            "url", "rank",
            F.coalesce("in_degree", F.lit(0)).alias("in_degree"),
            F.coalesce("out_degree", F.lit(0)).alias("out_degree"),
        )
    )


RANK_VS_DEGREE_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(3)},
i AS (SELECT dst AS url, count(*) AS in_degree FROM e GROUP BY dst)
SELECT r3.url, r3.rank, coalesce(i.in_degree, 0) AS in_degree, coalesce(d.deg, 0) AS out_degree
FROM r3 LEFT JOIN i USING (url) LEFT JOIN d ON d.src = r3.url"""


def second_round_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sources that still pass rank on in round two: ``(src, rank = r1, out_degree)``."""
    g = build_rank_graph(links_of(spark, data_dir))
    try:
        _, r1 = next(rank_rounds(g, rounds=1))
        active = r1.withColumnRenamed("url", "src").join(g.degrees, "src")
        return materialize(active.select("src", "rank", "out_degree"), "active-sources")
    finally:
        g.unpersist()


ACTIVE_SOURCES_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(1)}
SELECT r1.url AS src, r1.rank, d.deg AS out_degree FROM r1 JOIN d ON d.src = r1.url"""


def _written_rank_lines(spark: SparkSession, data_dir: str, fmt: str, output_path: str | None) -> DataFrame:
    r3 = pagerank(links_of(spark, data_dir), 3)
    rendered = with_rank_lines(r3, fmt)
    out = output_path or work_dir(spark, f"rank-lines-{fmt}")
    write_lines(rendered, out)
    return rendered.select("url", "rank", "line")


def compact_rank_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Three-round ranks rendered and written as ``(url,rank)`` lines."""
    return _written_rank_lines(spark, data_dir, "compact", output_path)


def tuple_rank_lines(spark: SparkSession, data_dir: str, output_path: str | None = None) -> DataFrame:
    """Three-round ranks rendered and written as ``('<url>', rank)`` lines."""
    return _written_rank_lines(spark, data_dir, "tuple", output_path)


REDIRECT = "<http://data.example.org/ontology/redirectsTo>"


def ranks_with_redirects(spark: SparkSession, data_dir: str, redirect: str = REDIRECT) -> DataFrame:
    """Three-round ranks in which links to a page's old or other names count for the page itself."""
    read = triples(dump_lines(spark, data_dir), keep=())
    return pagerank(links_between_final_pages(read, redirect), 3)


def title_search_index(spark: SparkSession, data_dir: str, path: str | None = None, prefix: str = RESOURCE_PREFIX) -> DataFrame:
    """Write the keyword index over all resource titles, and read it back: ``(word, url, rank)``.

    ``linkrank.operators.titles.look_up`` finds the pages of one word in it.
    """
    links = stored_links(spark, data_dir)
    ranks = pagerank(links, 3, stored=True)
    pages = links.select(F.explode(F.array("src", "dst")).alias("url")).distinct()
    out = path or work_dir(spark, "title-index")
    write_index(title_words(pages.join(ranks, "url", "left"), prefix), out)
    return spark.read.parquet(out).select("word", "url", "rank")


def rank_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten pages that gave each page most of its three-round rank, and their shares."""
    return top_contributors(links_of(spark, data_dir))


RANK_CONTRIBUTORS_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(3)},
g AS (SELECT e.dst AS url, e.src AS source, 0.85 * r2.rank / d.deg AS rank_given
      FROM e JOIN r2 ON r2.url = e.src JOIN d ON d.src = e.src),
o AS (SELECT *, CAST(row_number() OVER (PARTITION BY url ORDER BY round(rank_given, 9) DESC, source) AS INTEGER) AS position FROM g)
SELECT url, position, source, rank_given, rank_given / r3.rank AS share FROM o JOIN r3 USING (url) WHERE position <= 10"""
