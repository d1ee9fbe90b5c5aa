"""Near-duplicate documents, found by SetSketch registers and confirmed on whole sets.

A document is the set of its word shingles. Exact copies are set aside first. Each other
set gets a sketch: per register the smallest of its hashes, read as an exponential
variable and rounded to a power of a base, so that registers merge by taking the larger
one, and equal registers are the likelier the more alike two sets are. Documents that
agree in a band of registers meet, and their registers give their similarity by maximum
likelihood. Only those that may be similar enough form a candidate group, so text that many
documents share doesn't chain them together. Within a group, links are confirmed on whole sets.

Both searches work on blocks of bounded size, every two blocks that belong together in one
task, and leave out documents already known to be linked. Neither memory nor the number of
links therefore grows with the square of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashes import blocks, hash_sequences, hash_words, mix
from linkrank.operators.algorithms import weak_components
from linkrank.llm.row_keys import keyed_rows
from linkrank.session import materialize
from linkrank.sources.tables import read_table

# Two sets of similarity 0.8 share none of 30 bands of 6 registers once in 8,000 times, of 0.85 once in a million.
BANDS, ROWS = 30, 6
REGISTERS = BANDS * ROWS
BASE = 1.02
FACTORS = np.random.default_rng(7).integers(0, 1 << 31, REGISTERS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
# Pairs whose estimate is this far below the threshold, six deviations, are not compared in full.
MARGIN = 0.18
# Documents of one block that are compared by their registers.
BLOCK_SKETCHES = 10_000
# Shingles of one block of a candidate group.
BLOCK_SHINGLES = 4_000_000

SKETCH = "version long, doc_id long, n_shingles long, content binary, registers binary, bands array<long>"


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set of hashes."""
    low = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (FACTORS[:, None] * low[i : i + 2048]).min(axis=1), out=least)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def estimate_similarity(mine: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of one set and each of ``others``, from registers and set sizes."""
    larger, smaller = (mine > others).sum(1), (mine < others).sum(1)
    u = (size / (size + sizes))[:, None]
    v = 1 - u
    j = np.linspace(0, 1, 101)[None, :] * np.minimum(u / v, v / u)
    p = lambda x: -np.log1p(-np.maximum(x, 1e-12) * (BASE - 1) / BASE) / np.log(BASE)
    a, b = p(u - v * j), p(v - u * j)
    likelihood = larger[:, None] * np.log(a) + smaller[:, None] * np.log(b)
    likelihood += (REGISTERS - larger - smaller)[:, None] * np.log(np.maximum(1 - a - b, 1e-12))
    return j[np.arange(len(j)), likelihood.argmax(1)]


def shingle_sets(texts: pa.Array, length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each text's words, as hashes, and its set of shingles; fewer words make one shingle."""
    words, counts = hash_words(texts, lower=True)
    ends = np.cumsum(counts)
    for a, b in zip(ends - counts, ends, strict=True):
        own = words[a:b]
        yield own, np.unique(hash_sequences(own, min(length, len(own)))) if len(own) else own


def sketch_documents(docs: DataFrame, length: int) -> DataFrame:
    """SKETCH rows of ``docs`` (version, doc_id, text); texts without words have no content hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(2)):
                found = []
                for words, shingles in shingle_sets(batch.column(2).slice(a, b - a), length):
                    if not len(words):
                        found.append((0, None, None, []))
                        continue
                    registers = sketch(shingles)
                    bands = hash_sequences(registers.astype(np.uint64) + np.uint64(1), ROWS)[::ROWS]
                    bands = mix(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                    # Two sums over the words in order: together 128 bits.
                    order = np.arange(1, len(words) + 1, dtype=np.uint64)
                    content = np.array([(mix(words + order)).sum(), (mix(words ^ mix(order))).sum()], np.uint64)
                    found.append((len(shingles), content.tobytes(), registers.tobytes(), bands))
                n, content, registers, bands = zip(*found, strict=True)
                columns = [batch.column(0).slice(a, b - a), batch.column(1).slice(a, b - a), pa.array(n, pa.int64())]
                columns += [pa.array(content, pa.binary()), pa.array(registers, pa.binary()), pa.array(bands, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["version", "doc_id", "n_shingles", "content", "registers", "bands"])

    return docs.select("version", "doc_id", "text").mapInArrow(run, SKETCH)


def connect(rows: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> pd.DataFrame:
    """Links (src, dst) that connect all similar ``rows`` with each other.

    ``alike`` tells which of the given positions are similar to one. A search from each
    row in turn reaches only those not reached before.
    """
    links, left = [], np.arange(len(rows))
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            i = reached.pop()
            found = alike(i, left)
            reached += found.tolist()
            links += [(rows[i], rows[j]) for j in found]
            left = np.setdiff1d(left, found, assume_unique=True)
    return pd.DataFrame(links, columns=["src", "dst"], dtype="int64")


def compare_registers(docs: pd.DataFrame, threshold: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which ``docs`` (registers, n_shingles) may be similar enough to one of them."""
    sizes = docs["n_shingles"].to_numpy()
    registers = np.stack([np.frombuffer(r, np.uint16) for r in docs["registers"]])

    def alike(i: int, others: np.ndarray) -> np.ndarray:
        smaller, larger = np.minimum(sizes[i], sizes[others]), np.maximum(sizes[i], sizes[others])
        others = others[100 * smaller >= threshold * larger]
        similarity = estimate_similarity(registers[i], registers[others], sizes[i], sizes[others])
        return others[similarity >= threshold / 100 - MARGIN]

    return alike


def compare_sets(docs: pd.DataFrame, length: int, threshold: int) -> Callable[[int, np.ndarray], np.ndarray]:
    """Tells which ``docs`` (text, registers, n_shingles) are similar to one of them."""
    sets = [s for _, s in shingle_sets(pa.array(docs["text"], pa.string()), length)]
    candidates = compare_registers(docs, threshold)

    def similar(i: int, j: int) -> bool:
        common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
        return 100 * common >= threshold * (len(sets[i]) + len(sets[j]) - common)

    return lambda i, others: np.array([j for j in candidates(i, others) if similar(i, j)], int)


def pair_blocks(members: DataFrame, weight: Column, limit: int) -> DataFrame:
    """``members`` (group, row, ...) once for each two blocks ``a`` and ``b`` in which they are searched.

    A group's blocks are dealt by hash and hold about ``limit`` of ``weight`` each.
    """
    blocks = members.groupBy("group").agg(F.ceil(F.sum(weight) / limit).cast("int").alias("blocks"))
    placed = members.join(blocks, "group").withColumn("block", F.pmod(F.xxhash64("row"), "blocks").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.greatest(F.col("blocks") - 1, F.lit(0))))
    paired = placed.withColumn("other", other).where((F.col("blocks") == 1) | (F.col("block") != F.col("other")))
    both = F.least("block", "other").alias("a"), F.greatest("block", "other").alias("b")
    return paired.select(*members.columns, *both)


def find_near_duplicates(docs: DataFrame, length: int = 3, threshold: int = 85) -> DataFrame:
    """doc_id, ``n_shingles`` and ``component_id`` of each row of ``docs`` (doc_id, text).

    Two documents are linked if 100 times the shingles they share are at least
    ``threshold`` times those that either has; component_id is the smallest doc_id that
    links lead to, the document's own included. Words are cut at white space and A-Z read
    as a-z. Null texts and texts without words are linked with nothing. Rows that repeat
    a doc_id share its component; rows without one are left out. Other columns are
    ignored.
    """
    keyed = docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    keyed = keyed.select(F.xxhash64("text").alias("version"), "doc_id", "text")
    sketched = materialize(sketch_documents(keyed, length), "sketches")
    # Of exact copies, only the one with the smallest id is compared.
    copies = (
        sketched.where(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.min("doc_id").alias("first"), F.min_by(F.struct("version", "registers", "bands", "n_shingles"), "doc_id").alias("own"))
    )
    firsts = materialize(copies.select("content", "first", "own.*"), "distinct-sets")
    own = firsts.select(F.col("first").alias("row"), "version", "registers", "n_shingles")

    # All documents of a band meet at the smallest id among them, once for all the bands that share it.
    banded = firsts.select(F.col("first").alias("row"), F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("row").alias("group"), F.count(F.lit(1)).alias("n")).where("n > 1")
    met = materialize(banded.join(leaders, "band").select("group", "row").distinct(), "shared-bands")
    sketches = pair_blocks(met, F.lit(1), BLOCK_SKETCHES).join(own.drop("version"), "row")
    estimate = lambda docs: connect(docs["row"].to_numpy(), compare_registers(docs, threshold))
    candidates = sketches.groupBy("group", "a", "b").applyInPandas(estimate, "src long, dst long")
    groups = weak_components(candidates).select(F.col("url").alias("row"), F.col("component").alias("group"))

    tasks = materialize(pair_blocks(own.join(groups, "row"), F.col("n_shingles"), BLOCK_SHINGLES), "search-blocks")
    texts = tasks.join(keyed.withColumnRenamed("doc_id", "row"), ["row", "version"])
    confirm = lambda docs: connect(docs["row"].to_numpy(), compare_sets(docs, length, threshold))
    links = texts.groupBy("group", "a", "b").applyInPandas(confirm, "src long, dst long")
    linked = weak_components(links).select(F.col("url").alias("first"), "component")
    named = materialize(firsts.select("content", "first").join(linked, "first", "left"), "components")
    return sketched.join(named, "content", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first", "doc_id").alias("component_id")
    )


def keep_one_each(docs: DataFrame, length: int = 5, threshold: int = 80) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) without near duplicates, with their columns as they were.

    Of linked documents the one with the smallest doc_id stays. Rows that share a doc_id or
    have none are documents of their own, and come before the others.
    """
    rows = keyed_rows(docs)
    found = find_near_duplicates(rows.select(F.col("key").alias("doc_id"), "own.text"), length, threshold)
    copies = materialize(found.where("doc_id <> component_id").select(F.col("doc_id").alias("key")), "near-duplicates")
    return rows.join(copies, "key", "left_anti").select("own.*")


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stands for the group."""
    found = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
