"""Token ids of a corpus in grammar-compressed shards.

Documents are sorted by doc_id and written as shards, one row of a Parquet table each.
A shard has its own Re-Pair grammar: the pairs of symbols that stand together most often are
replaced by new symbols, again and again, until no pair within a document is frequent. This is
done first in the shard's distinct words, each counted as often as it stands in the text, and
then over the whole documents, so that phrases, passages and copied documents shrink, too.
The rules are stored with the number of ids that each symbol stands for, so a range of ids
can be decoded without what lies before it.

Columns of a shard: ``shard`` (ascending in doc_id order), ``doc_id`` and ``doc_symbols``
(documents and how many symbols each takes), ``symbols`` (the lower 16 bits of each, little-endian)
and ``tops`` (the 8 bits above), ``rules`` (pairs of 32-bit symbols; rule k makes symbol
``first_rule`` + k) and ``lengths`` (32-bit numbers of ids per rule).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.bpe import tokenizer_definition
from linkrank.llm.hashes import blocks, mix
from linkrank.llm.word_arrays import slices, tokenizer_chunks
from linkrank.session import materialize, work_dir
from linkrank.sources.tables import read_table

SHARD_BYTES = 32_000_000
# Letters that are one word to the tokenizer, too, and marks that are another one after them.
MARKED = "^(?P<letters>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<marks>[!#$%&*,.]*)$"
# A pair that stands less often saves no more than its rule takes.
FREQUENT = 6
SYMBOLS = 1 << 24
BORDER = -1  # stands between words or documents; no pair holds it

SHARD = "shard long, doc_id array<long>, doc_symbols array<int>, symbols binary, tops binary, first_rule int, rules binary, lengths binary"


@lru_cache(maxsize=1)
def library_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def joined(words: pa.StringArray) -> str:
    """All ``words`` with spaces between them."""
    return pc.binary_join(pa.ListArray.from_arrays(pa.array([0, len(words)], pa.int32()), words), " ")[0].as_py()


def encode_words(tokenizer: Tokenizer, words: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
    """All ids of ``words`` (texts without spaces), and how many each word has.

    Marks after letters are always encoded by themselves, so "then", "then," and "then."
    need one encoding of "then".
    """
    cut = pc.extract_regex(words, MARKED)
    letters, marks = (pc.struct_field(cut, name) for name in ("letters", "marks"))
    others = pc.if_else(pc.is_null(cut), words, pc.if_else(pc.equal(marks, ""), None, marks)).dictionary_encode()
    letters = letters.dictionary_encode()
    # Each word of letters ends with the only id of it that has the suffix, so no offsets are needed.
    coded = np.array(tokenizer.encode_batch_fast([joined(letters.dictionary)], add_special_tokens=False)[0].ids, np.int64)
    letter_sizes = np.diff(np.flatnonzero(word_ends(tokenizer)[coded]), prepend=-1)
    rest = tokenizer.encode(joined(others.dictionary), add_special_tokens=False)
    begins = np.fromiter((a for a, _ in rest.offsets), np.int64, len(rest.offsets))
    lengths = pc.utf8_length(others.dictionary).to_numpy().astype(np.int64) + 1
    other_sizes = np.bincount(np.searchsorted(np.cumsum(lengths), begins, side="right"), minlength=len(lengths))
    ids, sizes = np.append(coded, np.array(rest.ids, np.int64)), np.append(letter_sizes, other_sizes)
    # A word is its letters, if it has any, and then its marks or all of an unusual word.
    parts = np.stack([pc.fill_null(p.indices, -1).to_numpy().astype(np.int64) for p in (letters, others)], 1)
    held = parts >= 0
    place = (parts + [0, len(letter_sizes)])[held]
    ends = np.append(0, np.cumsum(sizes[place]))[np.append(0, np.cumsum(held.sum(1)))]
    return ids[slices((np.cumsum(sizes) - sizes)[place], sizes[place])], np.diff(ends)


def word_ends(tokenizer: Tokenizer) -> np.ndarray:
    """Whether each id ends a word."""
    ends = np.zeros(tokenizer.get_vocab_size(), bool)
    suffix = tokenizer.model.end_of_word_suffix
    ends[[i for token, i in tokenizer.get_vocab().items() if token.endswith(suffix)]] = True
    return ends


def replace_pairs(symbols: np.ndarray, first: int, weights: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Replace pairs of neighbours in ``symbols`` until none is frequent. Returns what is left, and the rules.

    New symbols count up from ``first``. ``weights`` tells how many places each symbol stands for.
    """
    rules = [np.empty((0, 2), np.int64)]
    active = np.ones(len(symbols), bool)  # a pair that was rare can't become frequent
    while True:
        active[-1:] = False
        at = np.flatnonzero(active)
        left, right = symbols[at], symbols[at + 1]
        inner = (left != BORDER) & (right != BORDER)
        at, pairs = at[inner], left[inner] << 32 | right[inner]
        # Most pairs are rare; counts of their hashes rule these out, so that few are told apart.
        bits = max(8, len(at).bit_length())
        slots = (mix(pairs.view(np.uint64)) >> np.uint64(64 - bits)).view(np.int64)
        counts = np.bincount(slots, None if weights is None else weights[at], 1 << bits)
        likely = (counts >= FREQUENT)[slots]
        at, coded = at[likely], pa.array(pairs[likely]).dictionary_encode()
        kinds, kind = coded.dictionary.to_numpy(), coded.indices.to_numpy()
        # In a run of one symbol every other pair overlaps the one before it.
        place = np.arange(len(at))
        repeated = (np.diff(at, prepend=-2) == 1) & (np.diff(kind, prepend=-1) == 0)
        apart = (place - np.maximum.accumulate(np.where(repeated, 0, place))) % 2 == 0
        at, kind = at[apart], kind[apart]
        times = np.bincount(kind, None if weights is None else weights[at], len(kinds))
        # Equal counts go in random order: in order of place, a copied text would shrink by one pair at a time.
        order = np.lexsort((mix(kinds.view(np.uint64)), -times))
        order = order[times[order] >= FREQUENT][: SYMBOLS - first]
        if not len(order):
            return symbols, np.concatenate(rules)
        rank = np.full(len(kinds), len(kinds))
        rank[order] = np.arange(len(order))
        rank = rank[kind]
        at, rank = at[rank < len(kinds)], rank[rank < len(kinds)]
        # Of overlapping pairs the more frequent one is replaced, if enough of its places are left.
        joined = np.diff(at) == 1
        wins = np.append(True, ~joined | (rank[1:] < rank[:-1])) & np.append(~joined | (rank[:-1] < rank[1:]), True)
        taken, rank = at[wins], rank[wins]
        worth = np.bincount(rank, None if weights is None else weights[taken], len(order)) >= FREQUENT
        taken, rank = taken[worth[rank]], rank[worth[rank]]
        made = kinds[order[worth]]
        rules.append(np.stack([made >> 32, made & 0xFFFFFFFF], 1))
        symbols[taken] = (first - 1 + np.cumsum(worth))[rank]
        first += len(made)
        active[:] = False
        active[at] = True
        new, stays = np.zeros(len(symbols), bool), np.ones(len(symbols), bool)
        new[taken], stays[taken + 1] = True, False
        symbols, active, new = symbols[stays], active[stays], new[stays]
        weights = None if weights is None else weights[stays]
        active |= new | np.append(new[1:], False)


def rule_lengths(rules: np.ndarray, first: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    lengths = [1] * first
    for a, b in rules.tolist():
        lengths.append(lengths[a] + lengths[b])
    return np.array(lengths[first:], np.int64)


def compress(tokenizer: Tokenizer, docs: list[int | None], counts: np.ndarray, chunks: list[pa.Array], end_id: int) -> dict:
    """One shard of ``docs``, whose texts are the ``chunks``, ``counts`` of them per document."""
    first = tokenizer.get_vocab_size()
    coded = pa.chunked_array(chunks, pa.string()).dictionary_encode().combine_chunks()
    codes, words = coded.indices.to_numpy(), coded.dictionary
    ids, sizes = encode_words(tokenizer, words)
    times = np.bincount(codes, minlength=len(words))
    symbols, rules = replace_pairs(np.insert(ids, np.cumsum(sizes), BORDER), first, np.repeat(times, sizes + 1))
    ends = np.flatnonzero(symbols == BORDER)
    sizes = np.diff(ends, prepend=-1) - 1
    starts, sizes = (ends - sizes)[codes], sizes[codes]
    ends = np.append(0, np.cumsum(sizes))[np.cumsum(counts)]
    symbols, more = replace_pairs(np.insert(symbols[slices(starts, sizes)], ends, BORDER), first + len(rules))
    rules = np.concatenate([rules, more])
    ends = np.flatnonzero(symbols == BORDER)
    symbols[ends] = end_id
    return {
        "doc_id": docs, "doc_symbols": np.diff(ends, prepend=-1).tolist(),
        "symbols": symbols.astype("<u2").tobytes(), "tops": (symbols >> 16).astype("u1").tobytes(), "first_rule": first,
        "rules": rules.astype("<u4").tobytes(), "lengths": rule_lengths(rules, first).astype("<u4").tobytes(),
    }


class ShardReader:
    """Decodes one shard, whole or in part."""

    def __init__(self, shard: dict):
        self.first = shard["first_rule"]
        self.symbols = np.frombuffer(shard["symbols"], "<u2") + (np.frombuffer(shard["tops"], "u1").astype(np.int64) << 16)
        lengths = np.frombuffer(shard["lengths"], "<u4").astype(np.int64)
        self.sizes = np.append(np.ones(self.first, np.int64), lengths)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.empty(self.sizes.sum(), "<u4")
        self.ids[: self.first] = np.arange(self.first)
        rules = np.frombuffer(shard["rules"], "<u4").reshape(-1, 2).astype(np.int64)
        latest, k = np.maximum.accumulate(rules.max(1)), self.first
        while k < len(self.sizes):  # all rules at once whose parts are known
            end = self.first + int(np.searchsorted(latest, k))
            a, b = rules[k - self.first : end - self.first].T
            self.ids[slices(self.starts[k:end], self.sizes[a])] = self.decode(a)
            self.ids[slices(self.starts[k:end] + self.sizes[a], self.sizes[b])] = self.decode(b)
            k = end
        self.doc_ends = np.cumsum(shard["doc_symbols"])

    def decode(self, symbols: np.ndarray) -> np.ndarray:
        return self.ids[slices(self.starts[symbols], self.sizes[symbols])]

    def document(self, i: int) -> np.ndarray:
        """All ids of the shard's document number ``i``."""
        return self.decode(self.symbols[self.doc_ends[i - 1] if i else 0 : self.doc_ends[i]])

    def part(self, i: int, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of document ``i``; only the symbols that hold them are decoded."""
        symbols = self.symbols[self.doc_ends[i - 1] if i else 0 : self.doc_ends[i]]
        ends = np.cumsum(self.sizes[symbols])
        a, b = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop) + 1
        skipped = ends[a - 1] if a else 0
        return self.decode(symbols[a:b])[start - skipped : stop - skipped]


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str | None = None, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text) to ``path``, in ascending order of doc_id.

    ``end_id`` is appended to each document. Null and empty texts hold nothing else.
    Documents without an id come first, and rows that repeat one stand in order of text;
    other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = library_tokenizer(definition.value)
        schema = pa.schema([
            ("shard", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("doc_symbols", pa.list_(pa.int32())),
            ("symbols", pa.binary()), ("tops", pa.binary()), ("first_rule", pa.int32()), ("rules", pa.binary()), ("lengths", pa.binary()),
        ])
        shard = TaskContext.get().partitionId() << 32
        docs, counts, chunks, size = [], [], [], 0

        def written() -> pa.RecordBatch:
            found = compress(tokenizer, docs, np.concatenate(counts), chunks, end_id)
            return pa.RecordBatch.from_pylist([{"shard": shard} | found], schema)

        for batch in batches:
            for a, b in blocks(batch.column(1)):
                words, number = tokenizer_chunks(batch.column(1).slice(a, b - a))
                docs.extend(batch.column(0).slice(a, b - a).to_pylist())
                counts.append(number)
                chunks.append(words)
                size += batch.column(1).slice(a, b - a).nbytes
                if size >= SHARD_BYTES:
                    yield written()
                    shard, size = shard + 1, 0
                    for held in (docs, counts, chunks):
                        held.clear()
        if docs:
            yield written()

    ordered = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).repartitionByRange("doc_id")
    ordered.sortWithinPartitions("doc_id", "text").mapInArrow(write, SHARD).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files at ``path``: doc_id, start, n_tokens and the ids' crc32.

    ``start`` counts the ids of all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                reader, n = ShardReader(shard), len(shard["doc_id"])
                found = [(len(ids), zlib.crc32(ids.tobytes())) for ids in map(reader.document, range(n))]
                sizes = np.array([size for size, _ in found], np.int64)
                columns = [[shard["shard"]] * n, shard["doc_id"], np.cumsum(sizes) - sizes, sizes, [c for _, c in found]]
                names = ["shard", "doc_id", "before", "n_tokens", "ids_crc32"]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    schema = "shard long, doc_id long, before long, n_tokens long, ids_crc32 long"
    docs = materialize(spark.read.parquet(path).mapInArrow(read, schema), "token-counts")
    # A row per shard: few enough for one ordered window.
    sizes = docs.groupBy("shard").agg(F.sum("n_tokens").alias("size"))
    earlier = F.sum("size").over(Window.orderBy("shard")) - F.col("size")
    shards = materialize(sizes.select("shard", earlier.alias("first")), "shard-starts")
    return docs.join(shards, "shard").select("doc_id", (F.col("first") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids as token files and report what the files hold."""
    path = work_dir(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), path, tokenizer_file)
    return read_token_files(spark, path)
