"""Quality rules for documents, judged together with their hosts.

Each document is measured and held against fixed rules. Two of them reject it at
once. The others are weak signs: they reject a document only if most documents of
its host fail rules too. A host's failure rate is shrunk towards the rate of all
hosts by a beta prior fitted to them, so that hosts with few documents aren't
condemned by one or two of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import spaced_words
from linkrank.session import materialize
from linkrank.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def measure(docs: DataFrame) -> DataFrame:
    """``docs`` as the struct column ``doc``, beside the measures of each text.

    A line repeats if it holds a word and equals an earlier line. A word repeats if it
    lies in three words in a row that stand twice or more in the text. Null and empty
    texts measure 0.
    """
    text = F.coalesce("doc.text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    cut = docs.select(F.struct("*").alias("doc")).select(
        "doc", spaced_words(F.col("doc.text")).alias("words"), lines.alias("lines")
    )
    triples = F.transform("words", lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    hashed = cut.withColumn("triples", F.slice(triples, 1, F.greatest(F.size("words") - 2, F.lit(0))))
    # With each triple's position in the low bits of its hash, a plain sort of numbers brings
    # equal triples together. Texts whose triples are all different need no sort.
    low = F.pow(F.lit(2), F.ceil(F.log2(F.size("words") + F.lit(2)))).cast("long")
    marked = F.transform("triples", lambda h, i: h.bitwiseAND(F.col("mask")).bitwiseOR(i.cast("long")))
    repeats = F.size(F.array_distinct("triples")) < F.size("triples")
    ordered = hashed.withColumn("mask", -low).withColumn(
        "placed", F.when(repeats, F.sort_array(marked)).otherwise(F.array().cast("array<bigint>"))
    )
    place = lambda x: x.bitwiseAND(-F.col("mask") - 1).cast("int")
    near = lambda x, y: x.bitwiseXOR(y).bitwiseAND(F.col("mask")) == 0
    at = lambda x, step: F.get("words", place(x) + step)
    same = lambda x, y: near(x, y) & (at(x, 0) == at(y, 0)) & (at(x, 1) == at(y, 1)) & (at(x, 2) == at(y, 2))
    again = F.filter(
        "placed",
        lambda x, i: F.coalesce(same(x, F.get("placed", i + 1)), F.lit(False))
        | F.coalesce(same(x, F.get("placed", i - 1)), F.lit(False)),
    )
    covered = F.flatten(F.transform(again, lambda x: F.array(place(x), place(x) + 1, place(x) + 2)))
    measured = F.struct(
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
    )
    # Filters on the measures can't move below a generator. Moved into the lambdas above,
    # they would cut the text again for every word.
    return ordered.select("doc", F.inline(F.array(measured)))


def apply_rules(
    measured: DataFrame,
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    max_symbol_rate: float = 0.5,
    max_word_length: float = 12.0,
    max_dup_lines: int = 5,
) -> DataFrame:
    """``measured`` with ``base_failed`` and ``suspect``: whether any rule, also a weak one, fails."""
    words = F.col("n_words")
    base = (words < min_words) | (F.col("n_repeat_words") > max_repeat_share * words)
    weak = (
        (F.col("n_symbols") > max_symbol_rate * words)
        | (F.col("word_chars") > max_word_length * words)
        | (F.col("n_dup_lines") > max_dup_lines)
    )
    return measured.withColumns({"base_failed": base, "suspect": base | weak})


def host_failure_rates(ruled: DataFrame) -> DataFrame:
    """(host, n_docs, n_failed, rate): each host's failure rate, shrunk by an empirical beta prior.

    The prior has the mean of all documents and the spread of the hosts' own rates, less
    what hosts of their sizes would differ by chance. So rates of small hosts that differ
    only by chance are drawn to the mean. Documents without a host share the host NULL.
    """
    hosts = materialize(
        ruled.groupBy("host").agg(F.count(F.lit(1)).alias("n_docs"), F.count_if("suspect").alias("n_failed")),
        "host-failures",
    )
    n_docs, mean = F.sum("n_docs"), F.sum("n_failed") / F.sum("n_docs")
    # The squared distances of the hosts' rates from the mean, each as often as it has documents.
    distance = F.sum(F.col("n_failed") ** 2 / F.col("n_docs")) - mean * F.sum("n_failed")
    excess = (distance - F.count(F.lit(1)) * mean * (1 - mean)) / F.nullif(n_docs - F.count(F.lit(1)), F.lit(0))
    spread = F.greatest(F.coalesce(excess, F.lit(0.0)), F.lit(1e-4))
    prior = hosts.agg(mean.alias("mean"), spread.alias("spread")).select(
        "mean", F.greatest(F.col("mean") * (1 - F.col("mean")) / F.col("spread") - 1, F.lit(1.0)).alias("weight")
    )
    rate = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    # The prior is one row.
    return hosts.join(F.broadcast(prior)).select("host", "n_docs", "n_failed", rate.alias("rate"))


def judge(ruled: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """``ruled`` (with ``host``) plus ``host_rate`` and ``kept``.

    A document goes if it fails a base rule, or if it is suspect and its host's rate
    exceeds ``max_host_rate``. The rates are written as a table first: Spark then knows
    its size, and sends it to all tasks only if it is small.
    """
    rates = materialize(host_failure_rates(ruled).select(F.col("host").alias("rated"), "rate"), "host-rates")
    bad = F.col("suspect") & (F.col("host_rate") > max_host_rate)
    return (
        ruled.join(rates, F.col("host").eqNullSafe(F.col("rated")), "left")
        .withColumnRenamed("rate", "host_rate")
        .drop("rated")
        .withColumn("kept", ~F.col("base_failed") & ~F.coalesce(bad, F.lit(False)))
    )


def keep_good(docs: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """The rows of ``docs`` (text, source) that pass the rules, with their columns as they were.

    Rows are judged one by one, repeated ones alike. Null and empty texts are too short.
    """
    ruled = apply_rules(measure(docs)).withColumn("host", F.col("doc.source"))
    return judge(ruled, max_host_rate).where("kept").select("doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    The measures are written once, without the texts, and both the hosts' rates and the
    verdicts are taken from them.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    measured = materialize(
        apply_rules(measure(docs)).select("doc.doc_id", F.col("doc.source").alias("host"), *MEASURES, "base_failed", "suspect"),
        "quality-measures",
    )
    return judge(measured).select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_rate")
