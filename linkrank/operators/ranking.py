"""Fixed-round link ranking over a distinct link set.

The rule, for a distinct link set E with out-degree deg(u):

    r0(u)     = 1.0 for every source u
    r{k+1}(v) = 0.15 + 0.85 * sum(r{k}(u) / deg(u) for (u, v) in E if r{k}(u) exists)

and v holds r{k+1} only if that sum has a term: pages that nothing ranked links
to vanish, and pages without out-links receive rank but pass nothing on. Ranks
are not normalised.

Physical design (see ``RankGraph``):

* The link set is turned into neighbour lists once. A source with very many links has
  several lists, each a row of its own, so no row or task holds more than its share. The
  lists are cached, dealt to partitions by source and list number, and sorted.
* Each round sends only the ranks (one row per ranked page and list) to these partitions and
  merges them with the sorted lists. The lists are neither moved nor sorted again, and a
  merge needs no hash table in memory.
* Contributions are summed per target with partial sums before the shuffle, which absorbs
  hub targets that a large share of all links point to.
* Every few rounds (five by default) and after the last, the ranks are written as a Parquet
  table under the checkpoint folder: a lost executor never replays more than those rounds,
  and the plan stays short.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterator

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.topk import top_k_per_group
from linkrank.session import materialize, work_dir

DAMPING = 0.85
BASE = 0.15


# Links in one neighbour list at most (on average, as links are dealt by a hash).
LIST_LINKS = 10_000


@dataclass
class RankGraph:
    """The cached neighbour lists of a distinct link set.

    ``adjacency`` has ``(src, part, out_degree, neighbors)``, ``degrees`` every source with its
    out-degree, and ``split`` the number of parts of the sources with several lists. If there
    are none, ``split`` is None and ``adjacency`` has no column ``part``.
    """

    adjacency: DataFrame
    degrees: DataFrame
    split: DataFrame | None

    def edges(self) -> DataFrame:
        """``(src, dst)`` of every link."""
        return self.adjacency.select("src", F.explode("neighbors").alias("dst"))

    def unpersist(self) -> None:
        self.adjacency.unpersist()


def build_rank_graph(
    links: DataFrame,
    num_partitions: int | None = None,
    list_links: int = LIST_LINKS,
    stored: bool = False,
    all_pages: bool = False,
) -> RankGraph:
    """Cache a distinct ``(src, dst)`` link set as neighbour lists, in the layout the rounds use.

    ``num_partitions`` fixes how many parts the lists are dealt to (default:
    ``spark.sql.shuffle.partitions``), ``list_links`` how many links a list holds. Unless
    ``stored`` says the links already come from a written table, they are first written
    once as a Parquet table (a lost executor then never recomputes the dedup). With
    ``all_pages``, pages without out-links have an empty list.
    """
    spark = links.sparkSession
    n = int(num_partitions or spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.select("src", "dst")
    if not stored:
        links = materialize(links, "links")
    degrees = materialize(links.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")), "out-degrees")
    parts = F.ceil(F.col("out_degree") / list_links).cast("int")
    split = degrees.where(F.col("out_degree") > list_links).select("src", "out_degree", parts.alias("parts"))
    keys, degree = ["src"], F.count("dst")
    if split.isEmpty():
        split = None
    else:
        keys, degree = ["src", "part"], F.coalesce(F.max("out_degree"), degree)
        dealt = F.coalesce(F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int"), F.lit(0))
        links = links.join(split, "src", "left").withColumn("part", dealt)
    # Grouping, sorting and joining by the keys need no further shuffle.
    if all_pages:
        ends = links.select(F.col("dst").alias("src")).distinct()
        links = links.unionByName(ends.withColumns({"part": F.lit(0)} if split is not None else {}), allowMissingColumns=True)
    lists = links.repartition(n, *keys).groupBy(*keys).agg(degree.alias("out_degree"), F.collect_list("dst").alias("neighbors"))
    adjacency = lists.sortWithinPartitions(*keys).persist(StorageLevel.MEMORY_AND_DISK)
    adjacency.count()  # only of a filled cache does Spark know how it is dealt and sorted
    return RankGraph(adjacency, degrees, split)


def initial_ranks(graph: RankGraph) -> DataFrame:
    """r0: rank 1.0 for every source."""
    return graph.degrees.select(F.col("src").alias("url"), F.lit(1.0).alias("rank"))


def with_lists(graph: RankGraph, held: DataFrame) -> DataFrame:
    """The neighbour lists of the pages ``src`` in ``held``, with its other columns. Only ``held`` is moved."""
    keys = ["src"]
    if graph.split is not None:
        keys = ["src", "part"]
        last = F.coalesce(F.col("parts"), F.lit(1)) - 1
        held = held.join(graph.split.select("src", "parts"), "src", "left").select(
            *held.columns, F.explode(F.sequence(F.lit(0), last)).alias("part")
        )
    return graph.adjacency.hint("merge").join(held, keys)


def contributions(graph: RankGraph, ranks: DataFrame, own: bool = False) -> DataFrame:
    """``(src, dst, share)``: one row per link whose source holds a rank.

    With ``own``, each ranked page also gives a row to itself, which holds its rank in the
    column ``own`` and has no share. The graph must have been built with ``all_pages``.
    """
    fed = with_lists(graph, ranks.select(F.col("url").alias("src"), "rank"))
    share = F.col("rank") / F.col("out_degree")
    if not own:
        return fed.select("src", F.explode("neighbors").alias("dst"), share.alias("share"))
    # A null at the end of a page's first list stands for the page itself.
    first = F.lit(True) if graph.split is None else F.col("part") == 0
    ends = F.when(first, F.array_append("neighbors", F.lit(None))).otherwise(F.col("neighbors"))
    given, linked = fed.select("src", "rank", "out_degree", F.explode(ends).alias("to")), F.col("to").isNotNull()
    return given.select(
        "src", F.coalesce("to", "src").alias("dst"), F.when(linked, share).alias("share"), F.when(~linked, F.col("rank")).alias("own")
    )


def damped_ranks(totals: DataFrame, damping: float = DAMPING, base: float = BASE) -> DataFrame:
    """``(url, rank)`` from ``(url, total)`` summed contributions."""
    return totals.select("url", (F.col("total") * damping + base).alias("rank"))


def sum_contributions(contribs: DataFrame) -> DataFrame:
    """``(url, total)``: incoming contributions summed per target (partial sums map-side)."""
    return contribs.groupBy(F.col("dst").alias("url")).agg(F.sum("share").alias("total"))


def rank_round(graph: RankGraph, ranks: DataFrame) -> DataFrame:
    """One round of the rule: r{k} -> r{k+1}."""
    return damped_ranks(sum_contributions(contributions(graph, ranks)))


def rank_rounds(
    graph: RankGraph,
    ranks: DataFrame | None = None,
    rounds: int = 3,
    start_round: int = 0,
    checkpoint_every: int = 5,
    state_dir: str | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Yield ``(k, r_k)`` for k = start_round+1 .. rounds, each written to storage.

    ``ranks`` is r at ``start_round`` (r0 by default). Every ``checkpoint_every``
    rounds, and always at the last, the ranks are written as a Parquet table (under
    ``state_dir/round=k`` when given), which bounds the plan and makes the round restartable.
    """
    spark = graph.adjacency.sparkSession
    current = initial_ranks(graph) if ranks is None else ranks
    root = state_dir or work_dir(spark, "ranks")
    for k in range(start_round + 1, rounds + 1):
        current = rank_round(graph, current)
        if k == rounds or (k - start_round) % max(1, checkpoint_every) == 0:
            current = materialize(current, "ranks", f"{root}/round={k}")
        yield k, current


def pagerank_partitioned(links: DataFrame, iterations: int = 3, num_partitions: int = 16) -> DataFrame:
    """The same ranks with the cached links split into ``num_partitions`` parts by source."""
    return pagerank(links, iterations, num_partitions=num_partitions)


def attach_ranks(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(src, neighbors, out_degree, rank)``: neighbour lists of ranked sources.

    For callers holding whole neighbour lists; the ranking rounds split long ones.
    """
    return adjacency.join(ranks.withColumnRenamed("url", "src"), "src").select(
        "src", "neighbors", F.size("neighbors").alias("out_degree"), "rank"
    )


def adjacency_contributions(state: DataFrame) -> DataFrame:
    """``(url, contrib)``: ``rank / out_degree`` to every neighbour of an attached row."""
    return state.select(
        F.explode("neighbors").alias("url"), (F.col("rank") / F.col("out_degree")).alias("contrib")
    )


def active_sources(adjacency: DataFrame, ranks: DataFrame) -> DataFrame:
    """Sources that hold a rank, i.e. that still pass rank on in the next round."""
    return adjacency.join(ranks.select(F.col("url").alias("src")), "src", "left_semi")


def pagerank(
    links: DataFrame,
    iterations: int = 3,
    num_partitions: int | None = None,
    list_links: int = LIST_LINKS,
    checkpoint_every: int = 5,
    stored: bool = False,
) -> DataFrame:
    """``(url, rank)`` after ``iterations`` rounds over a distinct link set.

    Zero or fewer rounds return r0. The result is a written table, so the
    cached link layout is released before returning. ``stored`` tells that
    ``links`` already reads a written table (it is then not written again).
    """
    graph = build_rank_graph(links, num_partitions, list_links, stored=stored)
    try:
        if iterations <= 0:
            return materialize(initial_ranks(graph), "ranks")
        result = None
        for _, result in rank_rounds(graph, rounds=iterations, checkpoint_every=checkpoint_every):
            pass
        return result
    finally:
        graph.unpersist()


def top_contributors(links: DataFrame, rounds: int = 3, k: int = 10) -> DataFrame:
    """``(url, position, source, rank_given, share)``: the ``k`` pages that gave each page most rank in the last round.

    ``share`` is the part of the page's rank that came from ``source``. Amounts are compared
    to nine decimals, equal ones in order of source. Each task first keeps its own ``k`` best
    per page, so a page with very many links is no burden.
    """
    graph = build_rank_graph(links)
    try:
        before = initial_ranks(graph)
        for _, before in rank_rounds(graph, rounds=rounds - 1):
            pass
        given = contributions(graph, before)
        ranks = materialize(damped_ranks(sum_contributions(given)), "ranks")
        amounts = given.select(F.col("dst").alias("url"), F.col("src").alias("source"), (F.col("share") * DAMPING).alias("rank_given"))
        best = top_k_per_group(amounts, ["url"], [F.desc(F.round("rank_given", 9)), F.asc("source")], k)
        shared = best.join(ranks, "url").withColumn("share", F.col("rank_given") / F.col("rank"))
        return materialize(shared.select("url", "position", "source", "rank_given", "share"), "contributors")
    finally:
        graph.unpersist()
