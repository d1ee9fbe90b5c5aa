"""How the sources of a corpus differ from each other, and which terms set each apart.

Each source of a language is a distribution over the language's frequent terms, smoothed
and held in whole billionths. Two distributions p and q differ by (p - q)^2 / (p + q),
rounded down for each term and summed over all terms.

A source's most telling terms are found without sorting its vocabulary. A term that is
more frequent in the source, rarer in the language and earlier in byte order than another
one always ranks before it. So each partition keeps only terms with fewer than k such
superiors (a skyband), the skybands are merged the same way, and what is left is ranked
exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.hashes import blocks
from linkrank.llm.word_arrays import LETTERS, word_strings
from linkrank.operators.topk import top_k_per_group
from linkrank.session import materialize
from linkrank.sources.tables import read_table

UNIT = 1_000_000_000  # probabilities are whole numbers of 1 / UNIT


def count_terms(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, n_docs): how often each term stands in each group, and in how many rows.

    Each group also has one row with the empty term and zeros, so that groups without
    terms are not lost. Texts are counted block by block before anything is shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, sources = (batch.column(i).dictionary_encode() for i in (0, 1))
            n_sources = len(sources.dictionary)
            group = langs.indices.to_numpy().astype(np.int64) * n_sources + sources.indices.to_numpy()

            def rows(group: np.ndarray, terms: pa.Array, n: np.ndarray, n_docs: np.ndarray) -> pa.RecordBatch:
                lang = langs.dictionary.take(pa.array(group // n_sources))
                source = sources.dictionary.take(pa.array(group % n_sources))
                return pa.RecordBatch.from_arrays([lang, source, terms, pa.array(n), pa.array(n_docs)], names)

            present = np.unique(group)
            zeros = np.zeros(len(present), np.int64)
            yield rows(present, pa.array([""] * len(present), pa.string()), zeros, zeros)
            for a, b in blocks(batch.column(2)):
                words, sizes = word_strings(batch.column(2).slice(a, b - a), LETTERS)
                if not len(words):
                    continue
                words = words.dictionary_encode()
                kinds = len(words.dictionary)
                in_doc = np.repeat(np.arange(b - a), sizes) * kinds + words.indices.to_numpy()
                in_doc, n = np.unique(in_doc, return_counts=True)
                cells, cell = np.unique(group[a:b][in_doc // kinds] * kinds + in_doc % kinds, return_inverse=True)
                n = np.bincount(cell, n, len(cells)).astype(np.int64)
                yield rows(cells // kinds, words.dictionary.take(pa.array(cells % kinds)), n, np.bincount(cell).astype(np.int64))

    names = ["lang", "source", "term", "n", "n_docs"]
    read = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    counted = read.mapInArrow(run, "lang string, source string, term string, n long, n_docs long")
    return counted.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))


def keep_frequent(counts: DataFrame, min_docs: int) -> DataFrame:
    """The rows of ``counts`` whose term stands in ``min_docs`` rows of its language, and the empty ones.

    Adds ``lang_n``, the term's count in the language, and ``leads``, true for one row per
    language and term.
    """
    everywhere = Window.partitionBy("lang", "term")
    return (
        counts.withColumns({
            "lang_n": F.sum("n").over(everywhere),
            "lang_docs": F.sum("n_docs").over(everywhere),
            "leads": F.min("source").over(everywhere) == F.col("source"),
        })
        .where((F.col("lang_docs") >= min_docs) | (F.col("term") == ""))
        .select("lang", "source", "term", "n", "lang_n", (F.col("leads") & (F.col("term") != "")).alias("leads"))
    )


def share(n: Column, total: Column, n_terms: Column) -> Column:
    """The smoothed probability of a term with ``n`` occurrences, in units. Decimals keep it exact."""
    top = (n + 2).cast("decimal(26,0)") * F.lit(UNIT).cast("decimal(10,0)")
    below = F.nullif(total + 2 * n_terms, F.lit(0)).cast("decimal(26,0)")
    return F.call_function("div", top, below) + 1


def divergence(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def skyband(order: np.ndarray, n: np.ndarray, lang_n: np.ndarray, k: int) -> np.ndarray:
    """Indices of the terms with fewer than ``k`` superiors.

    A superior has no smaller ``n``, no greater ``lang_n`` and comes earlier in ``order``.
    """
    ranked = np.lexsort((order, lang_n, -n))  # a superior always stands before its inferiors
    kept = ranked[:0]
    for i in range(0, len(ranked), 512):
        # Superiors among those kept are enough: the first k superiors of any term are kept.
        kept = np.append(kept, ranked[i : i + 512])
        superior = (
            (n[kept][:, None] >= n[kept]) & (lang_n[kept][:, None] <= lang_n[kept]) & (order[kept][:, None] < order[kept])
        )
        kept = kept[superior.sum(0) < k]
    return kept


def keep_skybands(cells: DataFrame, k: int) -> DataFrame:
    """The rows of ``cells`` (lang, source, term, n, lang_n and others) in their partition's skybands."""

    def band(rows: pa.Table) -> pa.Table:
        groups = [rows[c].combine_chunks().dictionary_encode() for c in ("lang", "source")]
        codes = [g.indices.to_numpy() for g in groups]
        order = pc.rank(rows["term"].combine_chunks(), tiebreaker="dense").to_numpy().astype(np.int64)
        n, lang_n = rows["n"].to_numpy(), rows["lang_n"].to_numpy()
        by_group = np.lexsort(codes)
        cuts = np.flatnonzero(np.diff(codes[0][by_group]) | np.diff(codes[1][by_group])) + 1
        kept = [g[skyband(order[g], n[g], lang_n[g], k)] for g in np.split(by_group, cuts)]
        return rows.take(pa.array(np.concatenate(kept)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, waiting = [], 0
        for batch in batches:
            kept.append(batch)
            waiting += len(batch)
            if waiting > 200_000:
                kept, waiting = band(pa.Table.from_batches(kept)).to_batches(), 0
        if any(map(len, kept)):
            yield from band(pa.Table.from_batches(kept)).to_batches()

    return cells.mapInArrow(run, cells.schema)


def telling_terms(cells: DataFrame, k: int) -> DataFrame:
    """Each group's ``k`` terms of greatest divergence from its language, among those more frequent in the group.

    The skybands of all partitions are written, which packs many of them into one
    partition; there they are merged before the ranking.
    """
    bands = materialize(keep_skybands(cells.where("p > q"), k), "skybands")
    merged = keep_skybands(bands, k).select("lang", "source", F.col("term").alias("item"), divergence(F.col("p"), F.col("q")).alias("value"))
    return top_k_per_group(merged, ["lang", "source"], [F.desc("value"), F.asc("item")], k, "rank")


def source_pairs(cells: DataFrame, groups: DataFrame) -> DataFrame:
    """(lang, source, item, value): the divergence of each two sources of a language.

    ``cells`` has the share ``p`` of each term in each source that holds it, ``groups`` the
    share ``none`` of a term that a source lacks. The result has a row for each two sources,
    so the list of sources, which every task gets, is always far smaller. A task holds one
    number per pair of sources.
    """
    listed = groups.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("source", "none"))).alias("sources"))
    known = {
        lang: (np.array([s["source"] for s in sources], object), np.array([s["none"] or 0 for s in sources], np.int64))
        for lang, sources in listed.collect()
    }
    shared = cells.sparkSession.sparkContext.broadcast(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            held, of = batch.column(1), batch.column(0).dictionary_encode()
            sizes = np.diff(held.offsets.to_numpy())
            flat, lang_of = held.flatten(), of.indices.to_numpy()
            owner = np.repeat(np.arange(len(batch)), sizes)
            names, shares = flat.field(0), flat.field(1).to_numpy()
            for code, lang in enumerate(of.dictionary.to_pylist()):
                sources, none = shared.value[lang]
                total = sums.setdefault(lang, np.zeros((len(none), len(none)), np.int64))
                mine = np.flatnonzero(lang_of[owner] == code)
                column = pc.index_in(names.take(pa.array(mine)), pa.array(sources, pa.string())).to_numpy()
                terms, row = np.unique(owner[mine], return_inverse=True)
                table = np.tile(none, (len(terms), 1))
                table[row, column] = shares[mine]
                for i in range(len(none)):
                    p, q = table[:, i : i + 1], table[:, i:]
                    total[i, i:] += ((p - q) ** 2 // (p + q)).sum(0)
        for lang, total in sums.items():
            sources = pa.array(shared.value[lang][0], pa.string())
            a, b = np.nonzero(~np.eye(len(total), dtype=bool))
            value = pa.array(total[np.minimum(a, b), np.maximum(a, b)])
            columns = [pa.array([lang] * len(a), pa.string()), sources.take(pa.array(a)), sources.take(pa.array(b)), value]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "source", "item", "value"])

    by_term = cells.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("held"))
    part = by_term.select("lang", "held").mapInArrow(run, "lang string, source string, item string, value long")
    found = part.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    return pairs.where("source <> item").join(found, ["lang", "source", "item"], "left").fillna(0, "value")


def audit_sources(docs: DataFrame, min_docs: int = 10, k: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for the rows of ``docs`` (text, lang, source).

    Part ``pair`` compares each source with every other one of its language, part ``term``
    lists its ``k`` most telling terms. Null texts, languages and sources are read as
    empty. Repeated rows count each time; other columns are ignored. A language without
    frequent terms has pairs of value 0, and an empty table gives no rows.
    """
    table = materialize(keep_frequent(count_terms(docs), min_docs), "term-counts")
    langs = table.groupBy("lang").agg(F.sum("n").alias("lang_total"), F.count_if("leads").alias("n_terms"))
    totals = table.groupBy("lang", "source").agg(F.sum("n").alias("total")).join(langs, "lang")
    groups = materialize(totals.withColumn("none", share(F.lit(0), F.col("total"), F.col("n_terms"))), "source-totals")
    cells = table.where("term <> ''").join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "n", "lang_n",
        share(F.col("n"), F.col("total"), F.col("n_terms")).alias("p"),
        share(F.col("lang_n"), F.col("lang_total"), F.col("n_terms")).alias("q"),
    )
    others = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(cells, groups).withColumn("rank", F.row_number().over(others))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    return pairs.select(*columns("pair")).unionByName(telling_terms(cells, k).select(*columns("term")))


def document_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the sources of all documents."""
    return audit_sources(read_table(spark, data_dir, "documents"))
