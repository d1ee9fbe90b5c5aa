"""Passages that repeat across or within documents, found with FM-indexes.

A window of 20 words is removed wherever it isn't the first of its kind in the corpus.
Equal windows hold the same anchor: the five neighbouring words in them with the smallest
hash. Neighbouring windows with one anchor form a span, so a corpus has far fewer spans
than words, and windows can only repeat where anchors do.

Spans equal word for word are settled by grouping: all but the first repeat entirely.
Where one anchor has different spans, their first copies are dealt to shards by anchor.
Each shard gets an FM-index: a wavelet matrix over the Burrows-Wheeler transform of its
spans. Backward search for each window then gives its matches in the shard, in order of
the corpus, and windows with an earlier match are reported.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.llm.hashes import blocks, hash_sequences, hash_words
from linkrank.llm.row_keys import keyed_rows
from linkrank.session import materialize
from linkrank.sources.tables import read_table

WINDOW, ANCHOR = 20, 5
WORD_AND_SPACE = re.compile(rb"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*")
# Words in one shard's index.
SHARD_WORDS = 100_000

# A row's place in the corpus: no two rows share one. ``nth`` is 0 where no other row has the doc_id.
PLACE = ["doc_id", "nth"]
SPAN = "anchor long, content long, doc_id long, nth long, start int, size int"


def find_spans(words: np.ndarray, counts: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """The spans of texts with ``counts`` words each: anchor, content, text, start and number of windows."""
    ends = np.cumsum(counts)
    grams = hash_sequences(words, ANCHOR)
    n = len(words) - window + 1
    if n < 1:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    # Place of the window's smallest hash, the first if equal, from ever wider parts of it.
    place, width, full = np.arange(len(grams)), 1, window - ANCHOR + 1
    while width < full:
        step = min(width, full - width)
        left, right = place[:-step], place[step:]
        place = np.where(grams[right] < grams[left], right, left)
        width += step
    place = place[:n]
    text = np.searchsorted(ends, np.arange(n), side="right")
    whole = np.arange(n) + window <= ends[text]
    new = whole & np.append(True, (place[1:] != place[:-1]) | (text[1:] != text[:-1]))
    first = np.flatnonzero(new)
    size = np.add.reduceat(whole.astype(np.int64), first) if len(first) else first
    # A hash of the whole span: sums of its windows' hashes and their order.
    whole_hash = hash_sequences(words, window) * (np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(1))
    plain = np.append(np.uint64(0), np.cumsum(hash_sequences(words, window)))
    placed = np.append(np.uint64(0), np.cumsum(whole_hash))
    stop = first + size
    shift = first.astype(np.uint64) * np.uint64(2)
    content = placed[stop] - placed[first] - shift * (plain[stop] - plain[first]) + size.astype(np.uint64)
    owner = text[first]
    return grams[place[first]].view(np.int64), content.view(np.int64), owner, first - (ends - counts)[owner], size


def list_spans(docs: DataFrame, window: int) -> DataFrame:
    """SPAN rows of ``docs`` (PLACE, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(2)):
                anchor, content, text, start, size = find_spans(*hash_words(batch.column(2).slice(a, b - a)), window)
                place = [batch.column(i).slice(a, b - a).take(pa.array(text)) for i in range(2)]
                columns = [pa.array(anchor), pa.array(content), *place, pa.array(start, pa.int32()), pa.array(size, pa.int32())]
                yield pa.RecordBatch.from_arrays(columns, ["anchor", "content", *PLACE, "start", "size"])

    return docs.select(*PLACE, "text").mapInArrow(run, SPAN)


class WaveletMatrix:
    """Counts any symbol before any place of a sequence in one step per bit."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels = []
        for bit in reversed(range(max(1, int(n_symbols - 1).bit_length()))):
            ones = (symbols >> bit) & 1 == 1
            packed = np.packbits(np.append(ones, np.zeros(64 - len(ones) % 64, bool)), bitorder="little").view("<u8")
            before = np.cumsum(np.bitwise_count(packed), dtype=np.int64) - np.bitwise_count(packed)
            self.levels.append((bit, packed, before, len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        every = np.arange(n_symbols)
        self.base = self._follow(every, np.zeros(n_symbols, np.int64))

    def _follow(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[at >> 6] + np.bitwise_count(packed[at >> 6] & low)
            at = np.where((symbols >> bit) & 1 == 1, zeros + ones, at - ones)
        return at

    def count(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each of ``symbols`` stands before its place in ``at``."""
        return self._follow(symbols, at) - self.base[symbols]


class FmIndex:
    """Finds sequences of ``length`` words in a text of numbers."""

    def __init__(self, text: np.ndarray, length: int):
        self.text, self.length, n = text, length, len(text)
        # Sort the text's places by the next ``length`` words, so that equal ones stand by place.
        rank, width = text.astype(np.int64), 1
        while width < length:
            step = min(width, length - width)
            following = np.append(rank[step:] + 1, np.zeros(min(step, n), np.int64))
            _, rank = np.unique(rank * (n + rank.max() + 2) + following, return_inverse=True)
            width += step
        self.places = np.argsort(rank, kind="stable")
        n_symbols = int(text.max()) + 1
        self.before = np.append(0, np.cumsum(np.bincount(text, minlength=n_symbols)))
        self.wavelets = WaveletMatrix(text[self.places - 1], n_symbols)

    def first_match(self, at: np.ndarray) -> np.ndarray:
        """For each of the sequences that begin at ``at``: the first place where it stands."""
        symbol = self.text[at + self.length - 1]
        low = self.before[symbol]  # matches of what was read so far begin here in ``places``
        for step in range(self.length - 2, -1, -1):
            symbol = self.text[at + step]
            low = self.before[symbol] + self.wavelets.count(symbol, low)
        return self.places[low]


def repeated_windows(spans: pd.DataFrame, window: int) -> pd.DataFrame:
    """The windows of ``spans`` (PLACE, start, words) that also stand earlier in one of them."""
    spans = spans.sort_values([*PLACE, "start"])
    words = [np.frombuffer(w, np.uint64) for w in spans["words"]]
    sizes = np.array([len(w) for w in words])
    _, numbers = np.unique(np.concatenate(words), return_inverse=True)
    # A zero ends each span; no window crosses it.
    text = np.insert(numbers + 1, np.cumsum(sizes), 0)
    begins = np.cumsum(sizes + 1) - sizes - 1
    windows = sizes - window + 1
    span = np.repeat(np.arange(len(sizes)), windows)
    offset = np.arange(windows.sum()) - np.repeat(np.cumsum(windows) - windows, windows)
    at = begins[span] + offset
    again = FmIndex(text, window).first_match(at) < at
    span, offset = span[again], offset[again]
    return pd.DataFrame({
        "doc_id": spans["doc_id"].to_numpy()[span], "nth": spans["nth"].to_numpy()[span],
        "start": (spans["start"].to_numpy()[span] + offset).astype(np.int32), "size": np.ones(len(span), np.int32),
    })


def find_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(PLACE, start, size): runs of ``size`` windows of ``docs`` (PLACE, text) that also start earlier in the corpus."""
    spans = list_spans(docs, window)
    shared = materialize(spans.groupBy("anchor").count().where("count > 1").select("anchor"), "shared-anchors")
    spans = materialize(spans.join(shared, "anchor", "left_semi"), "shared-spans")
    place = F.struct(*PLACE, "start")
    kinds = spans.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n"))
    kinds = materialize(kinds, "span-kinds")
    copied = kinds.where("n > 1").select("anchor", "content", "first")
    copies = spans.join(copied, ["anchor", "content"]).where(place > F.col("first")).select(*PLACE, "start", "size")

    mixed = kinds.groupBy("anchor").count().where("count > 1").select("anchor")
    firsts = kinds.join(mixed, "anchor").select("anchor", "content", "first.*")
    firsts = firsts.join(spans, ["anchor", "content", *PLACE, "start"]).groupBy(*PLACE).agg(
        F.collect_set(F.struct("anchor", "start", "size")).alias("spans")
    )
    firsts = materialize(firsts, "differing-spans")
    n_words = firsts.select(F.explode("spans").alias("s")).agg(F.sum(F.col("s.size") + window)).first()[0] or 0
    shards = int(n_words // SHARD_WORDS + 1)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for i, (*place, wanted) in enumerate(zip(*(batch.column(c).to_pylist() for c in (0, 1, 3)), strict=True)):
                words, _ = hash_words(batch.column(2).slice(i, 1))
                for s in wanted:
                    own = words[s["start"] : s["start"] + s["size"] + window - 1]
                    found.append((s["anchor"] % shards, *place, s["start"], own.tobytes()))
            kinds = [*[pa.int64()] * 3, pa.int32(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(list(zip(*found, strict=True)) or [[]] * 5, kinds, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["shard", *PLACE, "start", "words"])

    texts = docs.join(firsts, PLACE).select(*PLACE, "text", "spans")
    sharded = texts.mapInArrow(cut, "shard long, doc_id long, nth long, start int, words binary")
    search = lambda group: repeated_windows(group, window)
    return copies.unionByName(sharded.groupBy("shard").applyInPandas(search, "doc_id long, nth long, start int, size int"))


def place_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as structs ``own``, each with its PLACE.

    Only rows that share a doc_id are numbered, in order of a hash of their texts. They
    are written, so that they keep their numbers whenever they are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.struct("*").alias("own"))
    ids = rows.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    ids = materialize(ids, "repeated-ids")
    # The last key deals equal rows to several tasks.
    order = ["doc_id", F.xxhash64("own.text"), "nth"]
    shared = rows.join(ids, "doc_id", "left_semi").withColumn("nth", F.monotonically_increasing_id()).orderBy(*order)
    shared = materialize(shared.withColumn("nth", F.monotonically_increasing_id() + 1), "rows-of-repeated-ids")
    return rows.join(ids, "doc_id", "left_anti").withColumn("nth", F.lit(0).cast("long")).unionByName(shared)


def remove_from_rows(rows: DataFrame, window: int, layout: bool = False) -> DataFrame:
    """PLACE, ``n_words``, ``n_removed`` and ``kept`` of each of the placed ``rows`` with a doc_id.

    With ``layout``, the words kept have the white space of the text after them, else one space.
    """
    keyed = rows.where("doc_id is not null").select(*PLACE, F.col("own.text").alias("text"))
    repeats = find_repeats(keyed, window).groupBy(*PLACE).agg(F.collect_list(F.struct("start", "size")).alias("repeats"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in blocks(batch.column(2)):
                part = batch.slice(a, b - a)
                found = []
                for text, repeats in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True):
                    data = (text or "").encode()
                    words = data.split()  # bytes are split at ASCII white space only
                    n = len(words)
                    if layout and repeats:
                        words = WORD_AND_SPACE.findall(data)
                    if repeats:
                        change = np.zeros(n + 1, np.int64)
                        start = np.array([r["start"] for r in repeats])
                        np.add.at(change, start, 1)
                        np.add.at(change, start + [r["size"] + window - 1 for r in repeats], -1)
                        words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]
                    found.append((n, n - len(words), (b"" if layout and repeats else b" ").join(words).decode()))
                kinds = [pa.int64(), pa.int64(), pa.string()]
                columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), kinds, strict=True)]
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *columns], [*PLACE, "n_words", "n_removed", "kept"])

    found = keyed.join(repeats, PLACE, "left").select(*PLACE, "text", "repeats")
    return found.mapInArrow(remove, "doc_id long, nth long, n_words long, n_removed long, kept string")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """doc_id, ``n_words``, ``n_removed`` and ``kept`` (text) of each row of ``docs`` (doc_id, text).

    Words are cut at white space; ``kept`` joins those left by spaces. The first window
    of a kind is the one in the document with the smallest doc_id, and there the one that
    starts first. Null and empty texts have no words. Rows that repeat a doc_id are
    separate documents, in order of a hash of their texts; of equal rows, any one comes
    first. Rows without a doc_id are left out. Other columns are ignored.
    """
    return remove_from_rows(place_rows(docs.select("doc_id", "text")), window).drop("nth")


def cut_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` (doc_id, text, n_chars) with repeated words cut from the texts.

    Only the repeated passages go; line breaks and all else stay, and so do all other columns
    but n_chars. Rows that share a doc_id or have none are documents of their own, and come
    before the others. Documents of which nothing is left are dropped.
    """
    rows = keyed_rows(docs)
    placed = rows.select(F.col("key").alias("doc_id"), F.lit(0).cast("long").alias("nth"), "own")
    cut = remove_from_rows(placed, window, layout=True).where("n_removed > 0").select(F.col("doc_id").alias("key"), "kept")
    cut = materialize(cut, "cut-texts")
    own = {c: F.col("own")[c] for c in docs.columns}
    columns = own | {"text": F.coalesce("kept", own["text"])}
    if "n_chars" in own:
        columns["n_chars"] = F.when(F.col("kept").isNull(), own["n_chars"]).otherwise(F.length("kept"))
    return rows.join(cut, "key", "left").where("kept is null or kept <> ''").select(
        *[columns[c].cast(t).alias(c) for c, t in docs.dtypes]
    )


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document repeat earlier ones, and a digest of the rest."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
