"""Document quality by votes of the most similar labelled documents.

A text is described by its pairs of neighbouring characters, reduced to a few kinds
(letters by case, digits, white space, each punctuation mark), and by how many words
repeat the one before. These terms are weighted by how rare they are among all documents, and projected onto the main directions of a labelled sample
(latent semantic analysis). The sample's vectors go to every task; each document is
compared with all of them, and the nearest ones vote with their similarity as weight.

The model is fitted to at most SAMPLE labelled documents per label. Everything else is
counted over all rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashes import blocks, hash_words
from linkrank.sources.tables import read_table

SAMPLE, DIMENSIONS, NEIGHBOURS = 2000, 48, 25
BLOCK_ROWS = 512


def _kinds() -> np.ndarray:
    kind = np.zeros(256, np.int64)  # control characters
    kind[128:] = 1
    for at, chars in enumerate(("aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n"), 2):
        kind[list(chars.encode())] = at
    marks = [c for c in range(33, 127) if not chr(c).isalnum()]
    kind[marks] = np.arange(len(marks)) + 8
    return kind


KINDS = _kinds()
N_KINDS = int(KINDS.max()) + 1
PAIRS = N_KINDS * N_KINDS
# One more term counts words that repeat the word before; it weighs as much as several pairs.
TERMS, REPEAT_WEIGHT = PAIRS + 1, 6.0


def count_terms(texts: pa.Array) -> np.ndarray:
    """How often each pair of character kinds, and a repeated word, stands in each text."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].tolist()
    data = texts.buffers()[2]
    counts = np.zeros((len(texts), TERMS), np.float32)
    if data is None:
        return counts
    kinds = KINDS[np.frombuffer(data, np.uint8)[ends[0] : ends[-1]]]
    pairs = kinds[:-1] * N_KINDS + kinds[1:]
    words, n_words = hash_words(texts)
    again = np.append(0, np.cumsum(np.append(False, words[1:] == words[:-1])))
    stop = np.cumsum(n_words)
    for i in range(len(texts)):
        a, b = ends[i] - ends[0], ends[i + 1] - ends[0]
        if b - a > 1:
            counts[i, :PAIRS] = np.bincount(pairs[a : b - 1], minlength=PAIRS)
        if n_words[i] > 1:
            counts[i, PAIRS] = again[stop[i]] - again[stop[i] - n_words[i] + 1]
    return counts


def term_blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray]]:
    for a, b in blocks(texts):
        for i in range(a, b, BLOCK_ROWS):
            j = min(b, i + BLOCK_ROWS)
            yield i, j, count_terms(texts.slice(i, j - i))


def unit(vectors: np.ndarray) -> np.ndarray:
    """Each row with length 1; rows of zeros stay."""
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


class QualityModel:
    """Labelled vectors and how to make a document's vector."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, rarity: np.ndarray, shares: np.ndarray):
        """``shares``: of label 0 and 1 among all labelled documents; the sample may hold others."""
        self.rarity = rarity.astype(np.float32)
        self.rarity[PAIRS] *= REPEAT_WEIGHT
        weighted = self._weigh(counts)
        _, axes = np.linalg.eigh(weighted.T @ weighted)
        self.axes = axes[:, -DIMENSIONS:].astype(np.float32)
        self.vectors = unit(weighted @ self.axes)
        self.labels = labels
        self.weights = (shares / np.maximum(np.bincount(labels, minlength=2), 1))[labels].astype(np.float32)
        self.share = float(shares[1])

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        return unit(np.log1p(counts) * self.rarity)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """The weighted share of label 1 among each text's nearest neighbours."""
        if not len(self.vectors):
            return np.full(len(counts), self.share)
        vectors = unit(self._weigh(counts) @ self.axes)
        alike = vectors @ self.vectors.T
        k = min(NEIGHBOURS, alike.shape[1])
        near = np.argpartition(-alike, k - 1, axis=1)[:, :k]
        votes = np.clip(np.take_along_axis(alike, near, 1), 0, 1) ** 16 * self.weights[near]
        total = votes.sum(1)
        # Texts like no labelled one, empty ones among them, get the share of all.
        return np.where(total > 0, (votes * self.labels[near]).sum(1) / np.maximum(total, 1e-30), self.share)


def term_rarity(docs: DataFrame) -> np.ndarray:
    """The inverse document frequency of each term over all of ``docs``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, found = 0, np.zeros(TERMS, np.int64)
        for batch in batches:
            n += len(batch)
            for _, _, counts in term_blocks(batch.column(0)):
                found += (counts > 0).sum(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(-1, TERMS)), pa.array(np.append(n, found))], ["term", "n"])

    rows = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    count = dict(map(tuple, rows))
    return np.array([np.log((1 + count.get(-1, 0)) / (1 + count.get(i, 0))) + 1 for i in range(TERMS)])


def fit_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels`` (doc_id, quality 0 or 1) for ``docs`` (doc_id, text).

    Labels of other values, and those without a document, are left out.
    """
    known = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "quality")
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE) for q in (0, 1)]
    sample = picked[0].unionByName(picked[1])
    shares = np.zeros(2)
    for quality, n in known.groupBy("quality").count().collect():
        shares[quality] = n
    shares = shares / shares.sum() if shares.sum() else np.array([0.5, 0.5])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, counts in term_blocks(batch.column(1)):
                kept = pa.array([row.tobytes() for row in counts], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), kept], ["quality", "counts"])

    # The sample has a fixed number of rows at most.
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select(F.col("quality").cast("long"), "text")
    rows = texts.mapInArrow(run, "quality long, counts binary").collect()
    counts = np.array([np.frombuffer(r.counts, np.float32) for r in rows]).reshape(-1, TERMS)
    return QualityModel(counts, np.array([r.quality for r in rows], np.int64), term_rarity(docs), shares)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and ``score`` (0 to 1; higher: label 1 is likelier) of each row of ``docs`` (doc_id, text).

    Null and empty texts score the share of label 1. Each row is scored by itself;
    other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, counts in term_blocks(batch.column(1)):
                score = np.clip(shared.value.score(counts), 0, 1).astype(np.float64)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), pa.array(score)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, data_dir: str, threshold: float = 0.3) -> DataFrame:
    """Quality scores of all documents, from a model that a fifth of the doc_ids never enter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit_quality(docs, labels.where(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )
