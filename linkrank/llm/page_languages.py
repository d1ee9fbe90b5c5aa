"""Languages of web pages, from all evidence that a page and its host give.

Four pieces of evidence are combined by Bayes' rule: the likelihood of the page's text
under byte-triple models of each language, the language that its markup declares, its
address suffix, and how often its host's other pages are in each language. What a
declaration or suffix says is learnt from the pages whose text is clear. A host's shares
are smoothed towards those of its domain, and these towards those of all pages.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashes import blocks
from linkrank.session import materialize
from linkrank.sources.tables import read_table

BINS = 1 << 15
# How much more likely the best language must make a text than the next one, for its page to count as clear.
CLEAR = 100.0


def byte_triples(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashed byte triples of all texts, and where each text's begin and end; ASCII in lower case."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = texts.buffers()[2]
    if data is None:
        return np.empty(0, np.int64), ends[1:] * 0, ends[1:] * 0
    text = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].astype(np.uint32)
    text += 32 * ((text >= 65) & (text <= 90)).astype(np.uint32)
    text = np.append(text, np.full(2, 32, np.uint32))
    triples = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761)
    starts = ends[:-1] - ends[0]
    return (triples >> np.uint32(17)).astype(np.int64), starts, np.maximum(starts, ends[1:] - ends[0] - 2)


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of ``docs`` (text, lang) and the log-probability of each triple in each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for a, b in blocks(batch.column(1)):
                triples, starts, stops = byte_triples(batch.column(1).slice(a, b - a))
                for i, lang in enumerate(batch.column(0).slice(a, b - a).to_pylist()):
                    own = counts.setdefault(lang, np.zeros(BINS, np.int64))
                    own += np.bincount(triples[starts[i] : stops[i]], minlength=BINS)
        for lang, own in counts.items():
            used = np.flatnonzero(own)
            columns = [pa.array([lang] * len(used), pa.string()), pa.array(used), pa.array(own[used])]
            yield pa.RecordBatch.from_arrays(columns, ["lang", "triple", "n"])

    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    # At most BINS rows per language.
    rows = labelled.mapInArrow(run, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((len(languages), BINS), 0.5)
    counts[np.searchsorted(languages, rows["lang"]), rows["triple"]] += rows["sum(n)"]
    return languages, np.log(counts / counts.sum(1, keepdims=True))


def page_text(html: Column) -> Column:
    """The text of a page without scripts, styles and tags."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>", " ")
    return F.regexp_replace(bare, r"<[^>]*>", " ")


def text_likelihoods(pages: DataFrame, model: np.ndarray, text_weight: float, most_triples: float) -> DataFrame:
    """``pages`` (page_id, url, declared, text) with ``likelihood``, one log-likelihood per language, for the text."""
    shared = pages.sparkSession.sparkContext.broadcast(model.astype(np.float32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(3)):
                triples, starts, stops = byte_triples(batch.column(3).slice(a, b - a))
                sums = [np.append(0, np.cumsum(row[triples], dtype=np.float64)) for row in shared.value]
                weight = np.minimum(text_weight, most_triples / np.maximum(stops - starts, 1))
                likelihood = np.stack([(s[stops] - s[starts]) * weight for s in sums], 1)
                kept = [batch.column(i).slice(a, b - a) for i in range(3)]
                yield pa.RecordBatch.from_arrays(
                    [*kept, pa.array(list(likelihood), pa.list_(pa.float64()))], ["page_id", "url", "declared", "likelihood"]
                )

    return pages.mapInArrow(run, "page_id long, url string, declared string, likelihood array<double>")


def identify_languages(
    pages: DataFrame, docs: DataFrame, smoothing: float = 5.0, text_weight: float = 0.3, most_triples: float = 200.0
) -> DataFrame:
    """page_id, host, ``lang`` and its ``probability`` for each row of ``pages`` (page_id, url, html).

    ``docs`` (text, lang) teaches the text models. Pages without text, declaration or
    host are judged by what they have; without labelled documents there are no languages
    and lang is null. Only pages with clear text tell what declarations, suffixes and hosts
    say. Neighbouring triples of a text overlap, so each counts ``text_weight``, and those of a
    long text together ``most_triples`` at most: its language may not be the page's. Each row
    is judged by itself; other columns are ignored.
    """
    languages, model = fit_languages(docs)
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"(?i)<html[^>]*\slang\s*=\s*[\"']?([a-z]+)", 1))
    if not languages:
        return pages.select("page_id", F.lit(None).cast("string").alias("host"), F.lit(None).cast("string").alias("lang"), F.lit(None).cast("double").alias("probability"))
    read = pages.select(F.col("page_id").cast("long"), "url", declared.alias("declared"), page_text(F.col("html")).alias("text"))
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z]+://([^/:?#]+)", 1))
    ranked = F.sort_array("likelihood", asc=False)
    clear = (F.array_max("likelihood") < 0) & (F.get(ranked, F.lit(0)) - F.coalesce(F.get(ranked, F.lit(1)), F.lit(-1e9)) > math.log(CLEAR))
    best = F.when(clear, F.array_position("likelihood", F.array_max("likelihood")).cast("int") - 1)
    judged = materialize(
        text_likelihoods(read, model, text_weight, most_triples)
        .withColumns({"host": host, "best": best})
        .withColumn("suffix", F.element_at(F.split("host", r"\."), -1))
        .withColumn("domain", F.regexp_extract("host", r"([^.]+\.[^.]+)$", 1)),
        "page-likelihoods",
    )
    k = len(languages)
    tally = F.array(*[F.count_if(F.col("best") == i).cast("double") for i in range(k)])
    counts = lambda key: judged.groupBy(key).agg(tally.alias(f"{key}_pages"))
    everywhere = judged.agg(tally.alias("all_pages"))
    joined = judged.join(F.broadcast(everywhere))  # one row
    for key in ("declared", "suffix", "domain", "host"):
        joined = joined.join(materialize(counts(key), f"{key}-languages"), key, "left")

    def log_posterior(i: int) -> Column:
        of = lambda key: F.get(f"{key}_pages", F.lit(i))
        total = lambda key: sum((F.get(f"{key}_pages", F.lit(j)) for j in range(k)), F.lit(0.0))
        # A page's text is no evidence about its host.
        own, voted = F.coalesce((F.col("best") == i).cast("double"), F.lit(0.0)), F.col("best").isNotNull().cast("double")
        overall = (of("all") + 1) / (total("all") + k)
        domain = (of("domain") - own + smoothing * overall) / (total("domain") - voted + smoothing)
        prior = (of("host") - own + smoothing * domain) / (total("host") - voted + smoothing)
        # Chance of the declaration and of the suffix in this language.
        says = lambda key: (of(key) - own + smoothing * overall) / (total(key) - voted + smoothing) / overall
        return F.get("likelihood", F.lit(i)) + F.log(prior) + F.log(says("declared")) + F.log(says("suffix"))

    scored = joined.select("page_id", "host", F.array(*map(log_posterior, range(k))).alias("score"))
    top = F.array_max("score")
    share = 1 / F.aggregate("score", F.lit(0.0), lambda total, x: total + F.exp(x - F.array_max("score")))
    names = F.array(*map(F.lit, languages))
    return scored.select("page_id", "host", F.element_at(names, F.array_position("score", top).cast("int")).alias("lang"), share.alias("probability"))


def web_page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every web page."""
    return identify_languages(read_table(spark, data_dir, "pages"), read_table(spark, data_dir, "documents"))
