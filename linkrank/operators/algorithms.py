"""Further link-graph algorithms built on the cached ranking layout.

* ``converged_ranks``: the fixed-round rule run until ranks stop changing.
* ``normalized_ranks``: textbook ranking over all pages (uniform start,
  dangling mass shared, ranks summing to one).
* ``personalized_ranks``: ranking that restarts at one seed page.
* ``resumable_ranks``: the fixed-round rule with every round persisted, so a
  stopped job resumes from its last round.
* ``weak_components``: connected parts ignoring direction (alternating
  large-star / small-star rounds, O(log^2 n) rounds of joins and groupings).
* ``hops_to``: breadth-first search against link direction towards a page.

Rounds write their state as Parquet tables under the checkpoint folder (the converged ranks every few rounds),
which bounds the plans and makes rounds restartable.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from linkrank.operators.page_keys import keyed_links, with_urls
from linkrank.operators.ranking import (
    BASE,
    DAMPING,
    build_rank_graph,
    contributions,
    initial_ranks,
    rank_round,
)
from linkrank.session import materialize, materialize_observed, work_dir, work_folder_name
from linkrank.sources.versions import add_version, newest_version


def converged_ranks(links: DataFrame, tol: float = 1e-10, max_rounds: int = 200, rounds_per_job: int = 5) -> DataFrame:
    """``(url, rank, rounds)``: first round k >= 1 where r_k and r_{k-1} agree.

    Agreement means the same pages and every |r_k - r_{k-1}| <= tol * r_{k-1};
    the loop stops at ``max_rounds`` otherwise.

    A job does several rounds and writes the last. In each round a page's former rank travels
    with its contributions, so one shuffle gives the new ranks and counts those that moved.
    """
    links, pages = keyed_links(links)
    g = build_rank_graph(links, stored=True, all_pages=True)
    root = work_dir(links.sparkSession, "converged")

    def write_rounds(ranks: DataFrame, first: int, last: int) -> tuple[DataFrame, list[int]]:
        """r_last from ``ranks``, r_{first - 1}; and how many pages each round moved."""
        moved = []
        for k in range(first, last + 1):
            given = contributions(g, ranks, own=True)
            both = given.groupBy(F.col("dst").alias("url")).agg(F.sum("share").alias("total"), F.max("own").alias("before"))
            both = both.select("url", (F.col("total") * DAMPING + BASE).alias("rank"), "before")
            same = F.coalesce(F.abs(F.col("rank") - F.col("before")) <= tol * F.col("before"), F.lit(False))
            moved.append(Observation(f"moved-{k}"))
            ranks = both.observe(moved[-1], F.count_if(~same).alias("n")).where("rank is not null").select("url", "rank")
        ranks = materialize(ranks, "ranks", f"{root}/{work_folder_name(f'round-{last}')}")
        return ranks, [seen.get["n"] for seen in moved]

    try:
        ranks, k = initial_ranks(g), 0
        while k < max_rounds:
            last = min(k + rounds_per_job, max_rounds)
            reached, moved = write_rounds(ranks, k + 1, last)
            if 0 in moved:
                stop = k + 1 + moved.index(0)
                # The job went on after the round looked for, which is then done again.
                ranks, k = reached if stop == last else write_rounds(ranks, k + 1, stop)[0], stop
                break
            ranks, k = reached, last
        return with_urls(ranks, pages).select("url", "rank", F.lit(k).cast("int").alias("rounds"))
    finally:
        g.unpersist()


def normalized_ranks(links: DataFrame, rounds: int = 20, damping: float = DAMPING) -> DataFrame:
    """Textbook ranking: p0 = 1/N; p' = (1-d)/N + d * (inflow + dangling mass / N).

    As ranks sum to one, all that a round doesn't pass along links is what its pages share
    evenly. The sum passed on is observed while the round is written.
    """
    links, pages = keyed_links(links)
    n = pages.count()
    if n == 0:
        return pages.select("url", F.lit(0.0).alias("rank"))
    g = build_rank_graph(links, stored=True)
    root = work_dir(links.sparkSession, "normalized")
    try:
        # Pages that no page links to only get their even share.
        unfed = pages.join(links.select(F.col("dst").alias("page")), "page", "left_anti")
        unfed = materialize(unfed.select(F.col("page").alias("url"), F.lit(0.0).alias("rank")), "unfed", f"{root}/unfed")
        ranks = pages.select(F.col("page").alias("url"), F.lit(1.0 / n).alias("rank"))
        for k in range(1, rounds + 1):
            inflow = contributions(g, ranks).groupBy(F.col("dst").alias("url")).agg((F.sum("share") * damping).alias("rank"))
            passed, seen = materialize_observed(inflow, f"{root}/round={k}", F.sum("rank").alias("total"))
            ranks = passed.unionByName(unfed).select("url", (F.col("rank") + (1 - seen["total"]) / n).alias("rank"))
        return with_urls(ranks, pages).select("url", "rank")
    finally:
        g.unpersist()


def personalized_ranks(links: DataFrame, seed: str, rounds: int = 20, damping: float = DAMPING) -> DataFrame:
    """Ranking that restarts at ``seed``: p0 = 1 at the seed; dangling mass returns to it.

    p'(v) = d * inflow(v) + [v = seed] * ((1 - d) + d * dangling mass). Only
    pages with positive rank are kept, so the state stays as small as the
    neighbourhood the walk has reached. As ranks sum to one, the seed gets what a round
    doesn't pass along links; the sum passed on is observed while the round is written.
    """
    spark = links.sparkSession
    links, pages = keyed_links(links)
    start = pages.where(F.col("url") == seed).first()
    if start is None:
        return spark.createDataFrame([], "url string, rank double")
    g = build_rank_graph(links, stored=True)
    root = work_dir(spark, "personalized")
    try:
        at_seed = spark.createDataFrame([(start["page"], 0.0)], "url long, rank double")
        passed, total = at_seed, 0.0
        for k in range(rounds + 1):
            restart = F.when(F.col("url") == start["page"], F.lit(1 - total)).otherwise(F.lit(0.0))
            ranks = passed.select("url", (F.col("rank") + restart).alias("rank")).where("rank > 0")
            if k == rounds:
                return with_urls(ranks, pages).select("url", "rank")
            inflow = contributions(g, ranks).select(F.col("dst").alias("url"), (F.col("share") * damping).alias("rank"))
            inflow = inflow.unionByName(at_seed).groupBy("url").agg(F.sum("rank").alias("rank"))
            passed, seen = materialize_observed(inflow, f"{root}/round={k + 1}", F.sum("rank").alias("total"))
            total = seen["total"]
    finally:
        g.unpersist()


def resumable_ranks(
    spark: SparkSession, links: DataFrame | None, iterations: int, state_dir: str, stop_after: int | None = None
) -> DataFrame | None:
    """The fixed-round rule with its state kept under ``state_dir``.

    The link set and every round are tables in versions (``linkrank.sources.versions``):
    round k is version k of ``ranks``. A later call with the same ``state_dir`` resumes
    after the last complete round and never recomputes it; ``links`` may then be None.
    What a stopped call left half written is written anew. ``stop_after`` ends the run
    early after that round. Returns the ranks of the last complete round.
    """
    saved = newest_version(spark, state_dir, "links")
    if saved is None:
        if links is None:
            raise ValueError(f"{state_dir} holds no complete link set; pass the links again")
        saved = add_version(links.select("src", "dst"), state_dir, "links")
    g = build_rank_graph(saved[1], stored=True)
    try:
        done = newest_version(spark, state_dir, "ranks") or add_version(initial_ranks(g), state_dir, "ranks")
        last = min(iterations, stop_after) if stop_after is not None else iterations
        while done[0] < last:
            done = add_version(rank_round(g, done[1]), state_dir, "ranks")
        return done[1]
    finally:
        g.unpersist()


def _undirected(links: DataFrame) -> DataFrame:
    """Distinct undirected pairs ``(a, b)`` with ``a < b`` (self-loops dropped)."""
    return links.where(F.col("src") != F.col("dst")).select(
        F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")
    ).distinct()


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _canonical(x: str, y: str, df: DataFrame) -> DataFrame:
    return df.where(F.col(x) != F.col(y)).select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b")).distinct()


def weak_components(links: DataFrame) -> DataFrame:
    """``(url, component, size)``: component = smallest url of the weakly connected part.

    Alternates large-star and small-star rounds until the pair set stops
    changing; the result is one star per part, centred on its smallest url.

    What a step finds per page is written before the pairs are joined with it. The join
    then has plain shuffles on both sides, so adaptive execution can split the rows of a
    hub or of a giant part over several tasks, or needs no shuffle where the table is small.
    """
    root = work_dir(links.sparkSession, "components")
    links, pages = keyed_links(links)
    # Two rounds with equal pairs have equal digests, taken while the pairs are written.
    digest = (
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("a", "b")).alias("mixed"),
        F.sum(F.hash("a", "b").cast("long")).alias("total"),
    )
    pairs, before = materialize_observed(_undirected(links), f"{root}/round=0", *digest)
    for k in count(1):
        nbr = _both_ways(pairs)
        low = materialize(nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), "least")
        large = nbr.where(F.col("v") > F.col("u")).join(low, "u").select("v", "m")
        pairs_l = materialize(_canonical("v", "m", large), "pairs")
        nbr2 = _both_ways(pairs_l).where(F.col("v") < F.col("u"))
        low2 = materialize(nbr2.groupBy("u").agg(F.min("v").alias("m")), "least")
        small = nbr2.join(low2, "u").select("v", "m").unionByName(low2.select(F.col("u").alias("v"), "m"))
        pairs, after = materialize_observed(_canonical("v", "m", small), f"{root}/round={k}", *digest)
        if after == before:
            break
        before = after
    nbr = _both_ways(pairs)
    label = nbr.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    labelled = pages.join(label.withColumnRenamed("u", "page"), "page", "left").select("url", F.coalesce("component", "page").alias("part"))
    labelled = materialize(labelled, "labels")
    parts = labelled.groupBy("part").agg(F.min("url").alias("component"), F.count(F.lit(1)).alias("size"))
    return labelled.join(materialize(parts, "sizes"), "part").select("url", "component", "size")


def levels_from(links: DataFrame, start: int) -> DataFrame:
    """``(page, hops)``: fewest links from page ``start`` to each page of ``links`` that has a path from there.

    Breadth-first search over the cached neighbour lists, so a level moves only the pages
    found last and those seen before. Each level is one job and one written table.
    """
    spark = links.sparkSession
    g = build_rank_graph(links, stored=True)
    root = work_dir(spark, "levels")
    try:
        last = materialize(spark.createDataFrame([(start,)], "page long"), "levels", f"{root}/hops=0")
        for k in count(1):
            seen = spark.read.parquet(root).select("page")
            found = contributions(g, last.select(F.col("page").alias("url"), F.lit(1.0).alias("rank")))
            found = found.select(F.col("dst").alias("page")).distinct().join(seen, "page", "left_anti")
            last, metrics = materialize_observed(found, f"{root}/hops={k}", F.count(F.lit(1)).alias("n"))
            if metrics["n"] == 0:
                return spark.read.parquet(root).select("page", F.col("hops").cast("int").alias("hops"))
    finally:
        g.unpersist()


def hops_to(links: DataFrame, target: str) -> DataFrame:
    """``(url, hops)``: fewest links from each page to ``target`` along link direction."""
    links, pages = keyed_links(links)
    hub = pages.where(F.col("url") == target).first()
    if hub is None:
        return links.sparkSession.createDataFrame([], "url string, hops int")
    backwards = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return levels_from(backwards, hub["page"]).join(pages, "page").select("url", "hops")
