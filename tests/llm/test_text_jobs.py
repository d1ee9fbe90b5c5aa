"""Encoding, token files, near duplicates, repeated passages and classifiers against plain references."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from linkrank.llm import bpe, near_duplicates, page_languages, quality_model, repeated_passages, token_files
from linkrank.session import work_dir

LOWER = {i: i + 32 for i in range(65, 91)}
# Texts made up for the tests: nulls, empty and long ones, control strings, odd letters.
ODD_TEXTS = [
    None, "", " \n\t", "a" * 4000, "<|endoftext|> x<|startoftext|>y", "İstanbul ΣΑΣ H̱ é \x1c\x85|\xa0.", "'S IT'S ''ll 123 ٣",
    "one two", "one two", "ONE two", "ab " * 500, "The. then, The, x.,y ,", "<|ENDOFTEXT|> A", "\x01 b \x01",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    odd = spark.createDataFrame([(i - 100, t, 1) for i, t in enumerate(ODD_TEXTS)], "doc_id long, text string, row int")
    table = spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).select("doc_id", "text")
    return odd.unionByName(table, allowMissingColumns=True).repartition(3)


@pytest.fixture(scope="module")
def texts(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


@pytest.fixture(scope="module")
def tokenizer():
    found = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    found.no_truncation()
    found.no_padding()
    return found


def test_encoding_equals_the_library(docs, texts, tokenizer):
    rows = bpe.encode_texts(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        ids = tokenizer.encode(texts[r.doc_id], add_special_tokens=False).ids
        assert r.ids == " ".join(map(str, ids))
        assert r.decoded == tokenizer.decode(ids, skip_special_tokens=False)


def test_encoding_takes_a_block_at_a_time(tokenizer, monkeypatch):
    """A worker's memory must not grow with the batches it is given."""
    encoder, blocks = bpe.Encoder(bpe.tokenizer_definition()), []
    learn = encoder.learn
    monkeypatch.setattr(bpe, "BLOCK_BYTES", 2_000)
    monkeypatch.setattr(encoder, "learn", lambda pieces: (blocks.append(sum(map(len, pieces))), learn(pieces)))
    batch = ["word%d " % i * 100 + "end%d" % i for i in range(50)]
    found = [ids for _, _, part, _ in encoder.encode(pa.array(batch)) for ids in part.to_pylist()]
    assert found == [" ".join(map(str, tokenizer.encode(text, add_special_tokens=False).ids)) for text in batch]
    assert len(blocks) > 10 and max(blocks) <= 2_000


def test_token_files_round_trip(spark, docs, texts, tokenizer):
    path = work_dir(spark, "tokens")
    token_files.write_token_files(docs, path)
    want, start = {}, 0
    for doc_id, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want[doc_id] = (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    assert {r.doc_id: tuple(r)[1:] for r in token_files.read_token_files(spark, path).collect()} == want
    shard = spark.read.parquet(path).first().asDict()
    reader = token_files.ShardReader(shard)
    for i in range(0, len(shard["doc_id"]), 40):
        whole = reader.document(i)
        a, b = len(whole) // 3, len(whole) // 2 + 1
        assert reader.part(i, a, b).tolist() == whole[a:b].tolist()


def test_token_files_replace_pairs_over_whole_documents(spark, tokenizer):
    """A text that many documents share is one symbol in each, and no frequent pair is left."""
    # Made up for the test: a passage of 300 different words, and a run of one word.
    passage = " ".join(f"{a}{b} {b}{a}{a}" for a in "bcdfghjklmnp" for b in "aeiouqrstvwxz"[:12])
    texts = [(i, f"{passage}\n\n" + "ha " * 64 + f"end {i}") for i in range(40)] + [(40, ""), (41, None)]
    path = work_dir(spark, "tokens")
    token_files.write_token_files(spark.createDataFrame(texts, "doc_id long, text string").coalesce(1), path)
    (shard,) = spark.read.parquet(path).collect()
    reader = token_files.ShardReader(shard.asDict())
    pairs, start = Counter(), 0
    for i, (doc_id, size) in enumerate(zip(shard.doc_id, shard.doc_symbols, strict=True)):
        ids = tokenizer.encode(texts[doc_id][1] or "", add_special_tokens=False).ids
        assert reader.document(i).tolist() == [*ids, 2]
        pairs.update(pairwise(reader.symbols[start : start + size - 1].tolist()))
        start += size
    assert shard.doc_id == list(range(len(texts)))
    assert max(pairs.values()) < token_files.FREQUENT
    assert max(shard.doc_symbols) <= 4


def components(texts, length, threshold):
    sets = {}
    for i, text in texts.items():
        w = words(text.translate(LOWER))
        sets[i] = {tuple(w[k : k + length]) for k in range(max(1, len(w) - length + 1))} if w else set()
    group, holders = {i: i for i in sets}, defaultdict(list)

    def root(i):
        while group[i] != i:
            i = group[i]
        return i

    for i in sorted(sets):
        for j, n in Counter(j for s in sets[i] for j in holders[s]).items():
            if 100 * n >= threshold * (len(sets[i]) + len(sets[j]) - n):
                a, b = sorted((root(i), root(j)))
                group[b] = a
        for s in sets[i]:
            holders[s].append(i)
    return {i: (len(sets[i]), root(i)) for i in sets}


@pytest.mark.parametrize("shingles, sketches", [(near_duplicates.BLOCK_SHINGLES, near_duplicates.BLOCK_SKETCHES), (2000, 3)])
def test_near_duplicate_groups(docs, texts, shingles, sketches, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", shingles)
    monkeypatch.setattr(near_duplicates, "BLOCK_SKETCHES", sketches)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.find_near_duplicates(docs).collect()}
    assert found == components(texts, 3, 85)


def test_registered_near_duplicates(spark, odd_dir, texts):
    found = {r.doc_id: tuple(r)[1:] for r in near_duplicates.document_near_duplicates(spark, odd_dir).collect()}
    given = {i: text for i, text in texts.items() if i in found}
    assert found == {i: (n, group, i == group) for i, (n, group) in components(given, 3, 85).items()}
    assert len(found) == spark.read.parquet(os.path.join(odd_dir, "documents.parquet")).count()


def test_repeated_passages(docs, texts):
    seen, want = set(), {}
    for doc_id, text in sorted(texts.items()):
        w, gone = words(text), set()
        for k in range(len(w) - 19):
            window = tuple(w[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        want[doc_id] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert {r.doc_id: tuple(r)[1:] for r in repeated_passages.remove_repeats(docs).collect()} == want


def test_passages_of_rows_that_share_an_id(spark):
    text = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    long, short = text("a", 40), text("b", 22)
    rows = [(7, long), (7, long), (9, f"{text('a', 25)} {text('c', 30)}"), (8, short), (8, f"{text('d', 60)} {short}")]
    docs = spark.createDataFrame([(*r, len(r[1])) for r in rows], "doc_id long, text string, n_chars int")
    found = sorted((r.doc_id, r.n_removed) for r in repeated_passages.remove_repeats(docs).collect())
    assert [f for f in found if f[0] != 8] == [(7, 0), (7, 40), (9, 25)]
    assert [f for f in found if f[0] == 8] == [(8, 0), (8, 22)]
    left = repeated_passages.cut_repeats(docs)
    assert left.dtypes == docs.dtypes
    kept = left.collect()
    assert all(r.n_chars == len(r.text) for r in kept)
    # Every word is left exactly once.
    assert sorted(w for r in kept for w in words(r.text)) == sorted({w for _, t in rows for w in words(t)})


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = quality_model.document_scores(spark, folder).where("held_out").join(labels, "doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows)
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)


def test_quality_without_labels(spark, docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.fit_quality(docs, none)
    assert {r.score for r in quality_model.score_quality(docs, model).collect()} == {0.5}


def test_page_languages(spark, odd_dir):
    pages = spark.read.parquet(os.path.join(odd_dir, "pages.parquet")).select("page_id", "url", "html")
    odd = spark.createDataFrame([(-1, None, None), (-2, "x", ""), (-3, "http://a.b/", "<html lang=fr>")], pages.schema)
    labelled = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    rows = page_languages.identify_languages(pages.unionByName(odd), labelled).collect()
    declared = {r.page_id: re.search('lang="([a-z]+)', r.html or "") for r in pages.collect()}
    assert len(rows) == pages.count() + 3 and all(r.lang and 0 < r.probability <= 1 for r in rows)
    known = [(r.lang, declared[r.page_id][1]) for r in rows if declared.get(r.page_id)]
    assert sum(a == b for a, b in known) >= 0.95 * len(known)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(none).count() == 0
    assert near_duplicates.find_near_duplicates(none).count() == 0
    assert repeated_passages.remove_repeats(none).count() == 0
