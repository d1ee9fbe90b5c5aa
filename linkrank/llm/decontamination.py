"""Benchmark passages in documents, found by a prefix-filtered join.

A benchmark item is cut into windows of consecutive words, and a document is
contaminated where it holds a whole window. A document can hold a window only if it
holds the window's rarest word, so that word alone (the prefix of the window's words
in order of rarity) is joined; the word's place fixes where the window would begin, and
the words there are then compared one by one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.words import plain_words
from linkrank.session import materialize
from linkrank.sources.tables import read_table

# Windows sent to every task at once; a larger benchmark takes several passes.
WINDOWS_PER_PASS = 200_000


def item_windows(benchmark: DataFrame, size: int) -> DataFrame:
    """(item_id, window): ``size`` consecutive words each; a shorter item is one window."""
    words = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - size, F.lit(0)))
    return words.select("item_id", "words", F.explode(starts).alias("start")).select(
        "item_id", F.slice("words", F.col("start") + 1, F.lit(size)).alias("window")
    )


def rarest_words(windows: DataFrame, words: DataFrame, per_pass: int = WINDOWS_PER_PASS) -> DataFrame:
    """Each window with its rarest word in the documents (``key``) and the place of it (``at``).

    ``words`` holds each document's words. Only benchmark words are counted.
    """
    each = windows.select("window", F.posexplode("window").alias("at", "key"))
    known = materialize(each.select("key").distinct(), "benchmark-words")
    counts = materialize(_in_passes(
        known, per_pass,
        lambda part: words.select(F.explode("words").alias("word"))
        .join(F.broadcast(part), F.col("word") == F.col("key"))
        .groupBy("key").count(),
    ), "benchmark-word-counts")
    rarity = F.struct(F.coalesce("count", F.lit(0)), "key", "at")
    return each.join(counts, "key", "left").groupBy("window").agg(F.min(rarity).alias("rare")).select(
        "window", "rare.key", "rare.at"
    )


def _in_passes(table: DataFrame, per_pass: int, find) -> DataFrame:
    """The union of ``find(part)`` over parts of ``table`` with about ``per_pass`` rows each."""
    passes = -(-table.count() // per_pass) or 1
    part = lambda i: table if passes == 1 else table.where(F.pmod(F.xxhash64("key"), F.lit(passes)) == i)
    found = find(part(0))
    for i in range(1, passes):
        found = found.unionByName(find(part(i)))
    return found


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, size: int = 10, per_pass: int = WINDOWS_PER_PASS
) -> DataFrame:
    """Benchmark windows in each row of ``docs`` (doc_id, text; other columns are ignored).

    Returns doc_id, ``n_words``, ``n_hit`` (words inside any window found), ``items``
    (sorted ids, as text, of the items with windows found) and ``contaminated``. Null and
    empty texts have no words. Rows that repeat a doc_id, or have none, are separate
    documents. Items without words or without an id have no windows.
    """
    words = docs.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", plain_words(F.col("text")).alias("words")
    )
    windows = item_windows(benchmark.where(F.col("item_id").isNotNull()), size)
    owners = windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("owners"))
    keyed = materialize(
        rarest_words(windows.select("window").distinct(), words, per_pass).join(owners, "window"), "benchmark-windows"
    )
    # One row of each document stays even if no window is found in it.
    start = F.col("pos") - F.col("at")
    here = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window"))
    inside = (start >= 0) & (start + F.size("window") <= F.size("words"))
    placed = words.select("row", "doc_id", "words", F.posexplode_outer("words").alias("pos", "word"))
    hits = _in_passes(
        keyed, per_pass,
        lambda part: placed.join(
            F.broadcast(part), (F.col("word") == F.col("key")) & inside & (here == F.col("window")), "left"
        )
        .where(F.col("key").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
        .select(
            "row", "doc_id", F.size("words").cast("long").alias("n_words"), "owners",
            F.when(F.col("key").isNotNull(), F.sequence(start, start + F.size("window") - 1)).alias("covered"),
        ),
    )
    merged = hits.groupBy("row", "doc_id", "n_words").agg(
        F.size(F.array_distinct(F.flatten(F.collect_set("covered")))).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("owners")))).alias("items"),
    )
    return merged.select("doc_id", "n_words", "n_hit", "items", (F.col("n_hit") > 0).alias("contaminated"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark window, with their columns as they were.

    Each row is judged by its own text, whether or not others share its doc_id or have none.
    """
    key = F.struct(F.col("doc_id"), F.sha2("text", 256).alias("text_sha256"))
    found = find_contamination(docs.select(key.alias("doc_id"), "text"), benchmark, size).where("contaminated")
    bad = materialize(found.select(F.col("doc_id").alias("bad_key")).distinct(), "contaminated")
    same_id = F.col("own.doc_id").eqNullSafe(F.col("bad_key.doc_id"))
    same_text = F.sha2("own.text", 256) == F.col("bad_key.text_sha256")
    return docs.select(F.struct("*").alias("own")).join(bad, same_id & same_text, "left_anti").select("own.*")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark contamination of every document."""
    found = find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )
