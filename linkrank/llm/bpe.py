"""Byte-pair encoding and decoding of whole texts with a public vocabulary.

Texts are cut at spaces and line breaks, and only words not met before are encoded. The new words
of a block are merged together: an index maps each pair of neighbouring symbols to all
its places, the pair with the lowest rank is merged at all of them, and the lists of the
pairs beside them are brought up to date, until no place holds a pair with a rank.

The results equal those of the ``tokenizers`` library for files like word_bpe_49k.json,
whose words end in a suffix and whose words never span white space. The library itself
only reads the file and cuts unusual words.
"""

from __future__ import annotations

import json
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from linkrank.llm.hashes import blocks
from linkrank.llm.word_arrays import slices, tokenizer_chunks
from linkrank.sources.tables import read_table

# What the vocabulary's own pattern gives for printable ASCII in lower case, and the spaces between.
ASCII_WORD = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-z]+|[0-9]|[^ a-z0-9]+| ")
# Bytes of text encoded at once, which bounds a Python worker's memory however large its batches are,
# and pieces of text whose encoding it keeps.
BLOCK_BYTES = 4_000_000
KEPT_PIECES = 1_000_000
NO_RANK = 1 << 40


class Encoder:
    """Encodes and decodes texts by the tokenizer file with the given JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        self.library = Tokenizer.from_str(definition)
        vocab, suffix = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        # The symbol of each character within a word, and at its end; -1 for the line break between words.
        self.inner, self.last = np.full((2, 0x110000), -1, np.int32)
        for token, i in vocab.items():
            if len(token) == 1:
                self.inner[ord(token)] = i
            if len(token) == 1 + len(suffix) and token.endswith(suffix):
                self.last[ord(token[0])] = i
        tokens = {i: t for t, i in (vocab | self.special).items()}
        self.tokens = pa.array([tokens.get(i, "") for i in range(max(tokens) + 1)], pa.string())
        self.decimals = pa.array(map(str, range(max(tokens) + 1)), pa.string())
        # A pair of symbols is one number; the pairs are sorted, each with its rank.
        merges = [(vocab[a], vocab[b], vocab[a + b]) for a, b in spec["model"]["merges"]]
        self.first, self.second, self.made = np.array(merges, np.int64).T
        keys = self.first << 20 | self.second
        self.ranks = np.argsort(keys)
        self.pairs = keys[self.ranks]
        self.forget()

    def forget(self) -> None:
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.empty(0, np.int32), np.empty(0, np.int64)

    def cut_one(self, piece: str) -> list[str | int]:
        """The words of a piece of text, and the ids of special tokens in it."""
        if "<|" in piece and self.cut_special.search(piece):
            parts = self.cut_special.split(piece)
            return [x for p in parts if p for x in ([self.special[p]] if p in self.special else self.cut_one(p))]
        plain = self.library.normalizer.normalize_str(piece)
        return [word for word, _ in self.library.pre_tokenizer.pre_tokenize_str(plain)]

    def cut(self, pieces: list[str]) -> tuple[list[str], list[str | int], np.ndarray]:
        """``pieces`` in another order, all their words, and the number of words of each.

        Ordinary pieces are cut all at once, with spaces between them.
        """
        ascii_ones, others, odd = [], [], []
        for piece in pieces:
            if not piece.isprintable() or "<|" in piece:
                odd.append(piece)
            else:
                (ascii_ones if piece.isascii() else others).append(piece)
        words: list[str | int] = []
        counts = []
        if ascii_ones:
            found = ASCII_WORD.findall(" ".join(ascii_ones).lower())
            spaces = np.flatnonzero(np.fromiter((w == " " for w in found), bool, len(found)))
            words += [w for w in found if w != " "]
            counts.append(np.diff(np.concatenate([[-1], spaces, [len(found)]])) - 1)
        plain = self.library.normalizer.normalize_str(" ".join(others)) if others else ""
        lengths = np.fromiter(map(len, plain.split(" ")), np.int64) + 1
        if len(lengths) == len(others):
            found = self.library.pre_tokenizer.pre_tokenize_str(plain)
            words += [w for w, _ in found]
            starts = np.fromiter((place[0] for _, place in found), np.int64, len(found))
            counts.append(np.bincount(np.searchsorted(np.cumsum(lengths), starts, side="right"), minlength=len(others)))
        else:
            odd, others = others + odd, []
        each = [self.cut_one(piece) for piece in odd]
        words += [w for found in each for w in found]
        counts.append(np.fromiter(map(len, each), np.int64, len(each)))
        return ascii_ones + others + odd, words, np.concatenate(counts)

    def rank(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """The rank of each pair, NO_RANK if it never merges."""
        keys = first << 20 | second
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.ranks[at], NO_RANK)

    def merge(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``words``, and how many each word has."""
        letters = np.frombuffer("\n".join(["", *words, ""]).encode("utf-32-le"), np.uint32)
        ends = letters == ord("\n")
        ids = np.where(np.append(ends[1:], False), self.last[letters], self.inner[letters]).astype(np.int64)
        ids[ends] = -1
        owner = np.cumsum(ends)
        after, before = np.arange(1, len(ids) + 1), np.arange(-1, len(ids) - 1)
        places: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def index(at: np.ndarray, ranks: np.ndarray) -> None:
            """List the places ``at`` under their pairs' ``ranks``."""
            known = ranks < NO_RANK
            at, ranks = at[known], ranks[known]
            order = np.argsort(ranks, kind="stable")
            at, ranks = at[order], ranks[order]
            cuts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for a, b in pairwise([*cuts, len(at)]):
                rank = int(ranks[a])
                if rank not in places:
                    places[rank] = []
                    heappush(active, rank)
                places[rank].append(at[a:b])

        index(np.arange(len(ids) - 1), self.rank(ids[:-1], ids[1:]))
        while active:
            rank = heappop(active)
            a, b, new = self.first[rank], self.second[rank], self.made[rank]
            at = np.unique(np.concatenate(places.pop(rank)))
            # A place may have changed since it was listed.
            at = at[(ids[at] == a) & (ids[after[at]] == b)]
            if a == b:  # of overlapping pairs, as in three equal symbols, the first merges
                free, taken = [], -1
                for i, j in zip(at.tolist(), after[at].tolist(), strict=True):
                    if i != taken:
                        free.append(i)
                        taken = j
                at = np.array(free, np.int64)
            if not len(at):
                continue
            right = after[after[at]]
            sooner = np.minimum(self.rank(ids[before[at]], new), self.rank(new, ids[right])) < rank
            if sooner.any():
                # The merge makes a pair that goes first in its word; the word's other places wait.
                waits = np.isin(owner[at], owner[at[sooner]]) & (np.diff(owner[at], prepend=-2) == 0)
                index(at[waits], np.full(waits.sum(), rank))
                at, right = at[~waits], right[~waits]
            ids[after[at]] = -2
            ids[at], after[at], before[right] = new, right, at
            left = before[at]
            index(np.append(left, at), np.append(self.rank(ids[left], ids[at]), self.rank(ids[at], ids[right])))
        kept = ids[ids != -2]
        ends = np.flatnonzero(kept == -1)
        return kept[kept != -1], np.diff(ends) - 1

    def learn(self, pieces: set[str]) -> None:
        """Encode the ``pieces`` that aren't known yet."""
        if len(self.known) > KEPT_PIECES:
            self.forget()
        new = [piece for piece in pieces if piece not in self.known]
        if not new:
            return
        new, words, counts = self.cut(new)
        numbers: dict[str | int, int] = defaultdict()
        numbers.default_factory = numbers.__len__
        codes = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
        special = np.array([w if isinstance(w, int) else -1 for w in numbers])
        ids, sizes = self.merge(["" if isinstance(w, int) else w for w in numbers])
        if (special >= 0).any():
            ids = np.insert(ids, np.cumsum(sizes)[special >= 0], special[special >= 0])
            sizes = sizes + (special >= 0)
        each = sizes[codes]
        self.ids = np.append(self.ids, ids[slices((np.cumsum(sizes) - sizes)[codes], each)].astype(np.int32))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new)), strict=True))
        ends = np.append(0, np.cumsum(each))[np.append(0, np.cumsum(counts))]
        self.sizes = np.append(self.sizes, np.diff(ends))

    def encode(self, texts: pa.Array) -> Iterator[tuple[int, int, pa.Array, pa.Array]]:
        """Ranges of ``texts``, each with its texts' ids as decimals, and tokens, joined by spaces."""
        for a, b in blocks(texts, BLOCK_BYTES):
            chunks, counts = tokenizer_chunks(texts.slice(a, b - a))
            chunks = chunks.dictionary_encode()
            pieces, codes = chunks.dictionary.to_pylist(), chunks.indices.to_numpy()
            self.learn(set(pieces))
            starts = np.cumsum(self.sizes) - self.sizes
            rows = np.fromiter(map(self.known.__getitem__, pieces), np.int64, len(pieces))[codes]
            sizes = self.sizes[rows]
            ids = pa.array(self.ids[slices(starts[rows], sizes)])
            ends = pa.array(np.append(0, np.cumsum(sizes))[np.append(0, np.cumsum(counts))], pa.int32())
            joined = [pc.binary_join(pa.ListArray.from_arrays(ends, names.take(ids)), " ") for names in (self.decimals, self.tokens)]
            yield a, b, *joined


@lru_cache(maxsize=1)
def encoder(definition: str) -> Encoder:
    """The worker's encoder; it stays between tasks, with the words it has met."""
    return Encoder(definition)


def tokenizer_definition(tokenizer_file: str | None = None) -> str:
    """The tokenizer file's JSON text, which goes to the workers with the job.

    Without a file named, it is word_bpe_49k.json in the folder $TOKENIZER_DIR.
    """
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def encode_texts(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """doc_id, ``ids`` (decimals joined by spaces) and ``decoded`` of each row of ``docs`` (doc_id, text).

    ``decoded`` is the text that the ids stand for: their tokens joined by spaces. Null
    and empty texts have no ids. Each row is encoded by itself, so repeated and missing
    doc_ids change nothing; other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_file))
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.string()), ("decoded", pa.string())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(definition.value)
        for batch in batches:
            for a, b, ids, tokens in bpe.encode(batch.column(1)):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, b - a), ids, tokens], schema=schema)

    ready = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return ready.mapInArrow(encode, "doc_id long, ids string, decoded string")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the text decoded from them."""
    ids = F.col("ids")
    return encode_texts(read_table(spark, data_dir, "documents"), tokenizer_file).select(
        "doc_id",
        F.when(ids == "", 0).otherwise(F.length(ids) - F.length(F.replace(ids, F.lit(" "))) + 1).cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
