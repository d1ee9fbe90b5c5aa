"""Licence notices in documents, found by diagonal voting.

Every pair of neighbouring words in a document is joined to the places where the
same pair stands in a licence template. A copy of the template puts all its pairs
on one diagonal (document position minus template position); a copy with words
added or left out puts them on diagonals next to each other. Votes are counted per
diagonal and neighbouring diagonals are merged into spans. A span stands only if enough
different pairs of the template follow each other in it in the template's order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linkrank.llm.words import plain_words
from linkrank.sources.tables import read_table

# Short phrases that count only word for word, with their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Longer notices, which also count with some words changed.
NOTICES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit",
    "licensed under the apache license version 2 0": "apache",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this work is licensed under the gnu general public license version 3": "gpl",
    "licensed under a creative commons attribution 4 0 international license": "cc-by",
    "this work has been released into the public domain": "public-domain",
}

# Pairs of two of these words stand in any text and don't vote for a notice.
COMMON_WORDS = frozenset("a and any are by for has in into is of or the this to under use with".split())


def template_pairs(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """(template, label, exact, pairs of the template, position, first word, second word) rows."""
    rows = []
    for exact, templates in ((True, phrases), (False, notices)):
        for text, label in templates.items():
            words = text.split()
            if len(words) < 2:
                raise ValueError(f"a template needs two words at least: {text!r}")
            pairs = [
                (i, a, b)
                for i, (a, b) in enumerate(zip(words, words[1:], strict=False))
                if exact or not {a, b} <= COMMON_WORDS
            ]
            rows += [(text, label, exact, len(pairs), i, a, b) for i, a, b in pairs]
    return rows


def _labels(picked: Column) -> Column:
    return F.array_join(F.array_sort(F.collect_set(picked)), ",")


def _pairs_in_order(hits: Column, max_shift: int, longest: int) -> Column:
    """The length of the longest chain of ``hits`` (pos, at), sorted by pos.

    In a chain both places rise, and neighbours' diagonals are at most ``max_shift`` apart,
    so neighbours of a template of up to ``longest`` words are never further apart than both.
    """
    def add(found: Column, hit: Column) -> Column:
        shift = lambda h: h["pos"] - h["at"]
        before = F.filter(
            found["recent"],
            lambda h: (h["pos"] < hit["pos"]) & (h["at"] < hit["at"]) & (F.abs(shift(hit) - shift(h)) <= max_shift),
        )
        n = F.coalesce(F.array_max(F.transform(before, lambda h: h["n"])), F.lit(0)) + 1
        near = F.filter(found["recent"], lambda h: h["pos"] >= hit["pos"] - longest - max_shift)
        recent = F.array_append(near, F.struct(hit["pos"].alias("pos"), hit["at"].alias("at"), n.alias("n")))
        return F.struct(recent.alias("recent"), F.greatest(found["most"], n).alias("most"))

    none = F.array().cast("array<struct<pos:int,at:int,n:int>>")
    return F.aggregate(hits, F.struct(none.alias("recent"), F.lit(0).alias("most")), add, lambda found: found["most"])


def scan_licenses(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    max_shift: int = 3,
    min_share: float = 0.8,
) -> DataFrame:
    """Licence phrases and notices of each row of ``docs`` (doc_id, text).

    ``n_base``, ``first_word`` and ``last_word`` count the places of ``phrases`` and
    give their smallest and largest first word; ``labels`` also holds those of
    ``notices`` of which ``min_share`` of the voting pairs stand in order, with at most
    ``max_shift`` words added or left out between two of them. ``score`` is the largest
    such share, 1 for a phrase.

    Null and empty texts have no words and no labels. Rows that repeat a doc_id, or
    have none, are separate documents; other columns are ignored. The templates are a
    parameter of a few lines, so their pairs are sent to every task.
    """
    spark = docs.sparkSession
    templates = spark.createDataFrame(
        template_pairs(phrases, notices),
        "template string, label string, exact boolean, n_pairs int, at int, first string, second string",
    ).withColumn("pair", F.xxhash64("first", "second"))

    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", plain_words(F.col("text")).alias("words")
    )
    placed = words.select("row", "doc_id", "words", F.posexplode_outer("words").alias("pos", "word"))
    after = F.get("words", F.col("pos") + 1)
    voted = placed.withColumn("doc_pair", F.xxhash64("word", after)).join(
        F.broadcast(templates),
        (F.col("doc_pair") == F.col("pair")) & (F.col("word") == F.col("first")) & (after == F.col("second")),
        "left",
    )
    # One row of each document stays even if nothing matched.
    diagonals = (
        voted.where(F.col("template").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
        .select(
            "row", "doc_id", F.size("words").cast("long").alias("n_words"),
            "template", "label", "exact", "n_pairs", "pos", "at", (F.col("pos") - F.col("at")).alias("diagonal"),
        )
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", "diagonal")
        .agg(
            F.count(F.lit(1)).alias("votes"),
            F.collect_list(F.when(~F.col("exact"), F.struct("pos", "at"))).alias("hits"),
        )
    )
    # A new span of a notice begins where the next diagonal is too far away.
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(order) > max_shift)
    spans = (
        diagonals.withColumn("new", F.coalesce(apart, F.lit(True)).cast("int"))
        .withColumn("span", F.sum("new").over(order))
        .groupBy("row", "doc_id", "n_words", "template", "label", "exact", "n_pairs", "span")
        .agg(
            F.sum("votes").alias("votes"), F.array_sort(F.flatten(F.collect_list("hits"))).alias("hits"),
            F.min("diagonal").alias("start"),
        )
    )
    # Only spans with enough different pairs are worth a look at their order.
    different = F.size(F.array_distinct(F.col("hits.at"))) / F.col("n_pairs")
    longest = max((len(text.split()) for text in notices), default=0)
    in_order = _pairs_in_order(F.col("hits"), max_shift, longest) / F.col("n_pairs")
    share = F.when(F.col("exact"), F.col("votes") / F.col("n_pairs")).when(different >= min_share, in_order)
    spans = spans.withColumn("share", F.coalesce(share, F.lit(0.0)))
    whole = F.col("exact") & (F.col("share") == 1)
    found = whole | (~F.col("exact") & (F.col("share") >= min_share))
    return (
        spans.groupBy("row", "doc_id", "n_words")
        .agg(
            F.count_if(whole).alias("n_base"),
            F.min(F.when(whole, F.col("start"))).cast("long").alias("first_word"),
            F.max(F.when(whole, F.col("start"))).cast("long").alias("last_word"),
            _labels(F.when(whole, F.col("label"))).alias("base_labels"),
            _labels(F.when(found, F.col("label"))).alias("labels"),
            F.coalesce(F.max(F.when(found, F.col("share"))), F.lit(0.0)).alias("score"),
        )
        .drop("row")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence labels of every document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))
