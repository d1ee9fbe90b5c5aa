"""Licence scan, quality rules, decontamination and chat formatting against plain Python."""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter

import pytest

from linkrank.llm import chat, decontamination, licenses, quality_rules

LOWER = {i: i + 32 for i in range(65, 91)}
DOCS = "doc_id long, text string, lang string, source string, words int, row string"
# Rows made up for the tests: nulls, empty and odd texts, a repeated id, clashing column names.
ODD_DOCS = [
    (1, None, "en", "a", 1, "x"),
    (2, "", "en", None, None, None),
    (3, "  \n\t ", None, "a", 1, "x"),
    (None, "CC BY cc-by CC\x0bBY", "en", "a", 1, "x"),
    (4, "é All Rights Reserved. all rights\nreserved General Public License cc by", "en", "b", 1, "x"),
    (4, "é All Rights Reserved. all rights\nreserved General Public License cc by", "en", "b", 1, "x"),
    (5, "a b a b a b a b\na b a b\n\n a b a b\na b a b", "en", "b", 1, "x"),
    (6, "w " * 3000 + "x y z\x85", "en", "b", 1, "x"),
    (7, "nö|* <b> K İ Σς " * 60, "en", "c", 1, "x"),
]


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, odd_dir):
    odd = spark.createDataFrame(ODD_DOCS, DOCS)
    table = spark.read.parquet(os.path.join(odd_dir, "documents.parquet"))
    return odd.unionByName(table.select("doc_id", "text", "lang", "source"), allowMissingColumns=True)


def test_license_places(docs):
    def expected(text):
        words, found = plain(text), []
        for phrase, label in licenses.PHRASES.items():
            p = phrase.split()
            found += [(i, label) for i in range(len(words)) if words[i : i + len(p)] == p]
        at = [i for i, _ in found]
        return len(words), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))

    want = Counter((r.doc_id, *expected(r.text)) for r in docs.collect())
    rows = licenses.scan_licenses(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows) == want
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) for r in rows)
    assert all(0 <= r.score <= 1 and (r.score > 0) == (r.labels != "") for r in rows)


def test_changed_notice_is_still_found(spark):
    notice = "Redistribution and use, in any source and binary forms, with or without modification, are permitted"
    rows = licenses.scan_licenses(spark.createDataFrame([(1, notice), (2, "binary forms of life")], "doc_id long, text string"))
    assert {r.doc_id: r.labels for r in rows.collect()} == {1: "bsd", 2: ""}


def test_repeated_or_scrambled_pairs_are_no_notice(spark):
    # Made up: a table of numbers, and a notice's pairs of words in reverse order.
    notice = "licensed under the apache license version 2 0".split()
    scrambled = " ".join(f"{a} {b}" for a, b in reversed(list(zip(notice, notice[1:], strict=False))))
    texts = ["2.0 " * 5, "4.0 " * 7, "2.0 " * 3000, scrambled, "2.0 2.0 " + " ".join(notice) + " 2.0"]
    rows = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    found = {r.doc_id: (r.labels, round(r.score, 2)) for r in rows}
    assert found == {0: ("", 0), 1: ("", 0), 2: ("", 0), 3: ("", 0), 4: ("apache", 1)}


def measures(text):
    text, words = text or "", spaced(text)
    triples = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    n = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if n[t] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if spaced(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_quality_measures(docs):
    rows = quality_rules.measure(docs).select("doc.doc_id", *quality_rules.MEASURES).collect()
    assert Counter(map(tuple, rows)) == Counter((r.doc_id, *measures(r.text)) for r in docs.collect())


def test_quality_rules_keep_columns_and_clean_rows(docs):
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    for r in kept.collect():
        n, repeated = measures(r.text)[0], measures(r.text)[4]
        assert n >= 50 and 100 * repeated <= 50 * n
    assert quality_rules.keep_good(docs.limit(0)).count() == 0


def test_suspect_document_goes_only_with_a_bad_host(spark):
    clean = " ".join(f"word{i}" for i in range(80))
    marked = " ".join(f"word{i}|*" for i in range(80))
    rows = [(i, marked if i else clean, "en", "bad") for i in range(200)]
    rows += [(1000 + i, clean if i else marked, "en", "good") for i in range(200)]
    kept = quality_rules.keep_good(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in kept.collect()} == {0, *range(1000, 1200)}


def contamination(text, items, size=10):
    words, hit, ids = plain(text), set(), set()
    at = {}
    for i, w in enumerate(words):
        at.setdefault(w, []).append(i)
    for item_id, item in items:
        w = plain(item)
        for k in range(max(1, len(w) - size + 1) if w else 0):
            window = w[k : k + size]
            for i in at.get(window[0], []):
                if words[i : i + len(window)] == window:
                    hit.update(range(i, i + len(window)))
                    ids.add(str(item_id))
    return len(words), len(hit), sorted(ids)


@pytest.mark.parametrize("per_pass", [200_000, 700])
def test_contamination(spark, docs, odd_dir, per_pass):
    table = spark.read.parquet(os.path.join(odd_dir, "benchmark.parquet"))
    passage = "all rights reserved general public license cc by"
    more = spark.createDataFrame([(-1, passage), (-2, "w"), (-3, None), (-4, ". ."), (None, "a b")], "item_id long, text string")
    benchmark = table.unionByName(more)
    items = [(r.item_id, r.text) for r in benchmark.collect() if r.item_id is not None]
    want = [(r.doc_id, *contamination(r.text, items)) for r in docs.collect()]
    rows = decontamination.find_contamination(docs, benchmark, per_pass=per_pass).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in rows) == Counter((*w[:3], tuple(w[3])) for w in want)
    assert all(r.contaminated == (r.n_hit > 0) for r in rows)
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns
    clean = Counter(tuple(r) for r in docs.collect() if not contamination(r.text, items)[1])
    assert Counter(tuple(r) for r in left.collect()) == clean


def test_clean_rows_stay_beside_contaminated_ones(spark):
    passage = "one two three four five six seven eight nine ten"
    rows = [(None, passage), (None, "clean"), (None, None), (1, f"so {passage}"), (1, "clean"), (2, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, passage)], "item_id long, text string")
    left = decontamination.drop_contaminated(docs, benchmark)
    assert Counter(tuple(r) for r in left.collect()) == Counter(r for r in rows if passage not in (r[1] or ""))


def test_empty_benchmark(docs, spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.find_contamination(docs, none).where("contaminated").count() == 0


def test_chats_read_back(spark, odd_dir):
    table = spark.read.parquet(os.path.join(odd_dir, "conversations.parquet"))
    # Made up: texts that imitate the markup and its escapes.
    tricky = ["</turn> <turn user>&lt;&amp;lt;", "\\n &", None, "a>b", "Σ \n\n"]
    more = [(-1, i, role, text) for i, (text, role) in enumerate(zip(tricky, ["user", "assistant", None, "assistant", "x>y"], strict=True))]
    talks = table.unionByName(spark.createDataFrame(more, table.schema))
    by = {}
    for r in talks.collect():
        by.setdefault(r.conv_id, []).append((r.turn, r.role or "", r.text or ""))
    rows = {r.conv_id: r for r in chat.training_chats(talks).collect()}
    assert rows.keys() == by.keys()
    for conv, said in by.items():
        assert rows[conv].n_turns == len(said)
        turns = [t for t, _, _ in said]
        if len({*turns}) == len(turns) and None not in turns:
            said.sort()
            trained = "".join(text for _, role, text in said if role == "assistant")
            assert rows[conv].turns_sha256 == sha("".join(f"{role}\n{text}\n" for _, role, text in said))
            assert (rows[conv].loss_chars, rows[conv].loss_sha256) == (len(trained), sha(trained))


def test_events_fold_into_messages(spark):
    # A made-up log: a streamed reply, an edited question, a regenerated answer, out of order.
    log = [
        (1, 10, 1, "assistant", 5, "delta", "lo"), (1, 10, 1, "assistant", 4, "delta", "Hel"),
        (1, 10, 1, "assistant", 4, "delta", "Hel"),
        (1, 9, 0, "user", 1, "delta", "Hi"), (1, 9, None, None, 2, "edit", "Hey"), (1, 9, None, None, 3, "delta", None),
        (1, 11, 2, "assistant", 6, "delta", "bad"), (1, 11, 2, "assistant", 7, "regenerate", None), (1, 11, 2, "assistant", 8, "delta", "good"),
    ]
    schema = "conv_id long, message_id long, turn long, role string, seq long, kind string, text string"
    events = spark.createDataFrame(log, schema)
    row = chat.format_chats(events).first()
    assert row.formatted == "<turn user>Hey</turn>\n<turn assistant>Hello</turn>\n<turn assistant>good</turn>\n"
    assert [s.text for s in row.segments if s.loss] == ["Hello", "good"]
    assert chat.format_chats(events.limit(0)).count() == 0
