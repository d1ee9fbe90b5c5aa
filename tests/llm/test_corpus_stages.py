"""The corpus pipeline over odd rows, and the verdicts about hosts and pages. All texts are made up."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from linkrank.llm import page_languages
from linkrank.llm.quality_rules import judge
from linkrank.session import materialize

RANDOM = random.Random(8)


def prose(n):
    """``n`` made-up words in lines of ten."""
    words = ["".join(RANDOM.choices("abcdefghijklmnoprstuv", k=RANDOM.randint(3, 8))) for _ in range(n)]
    return "\n".join(" ".join(words[i : i + 10]) for i in range(0, n, 10))


def test_stages_keep_clean_rows_and_layout(spark, scratch_dir):
    a, b, c, d, e, f, question = (prose(n) for n in (100, 100, 100, 80, 40, 40, 20))
    passage = prose(30)
    near_b = b.replace(b.split()[50], "other", 1)
    rows = [
        (1, a), (1, near_b), (2, b), (None, c), (None, c), (3, f"{d}\n{passage}\n  end"), (4, f"{e}\n\n{passage}\n\t{f}"),
        (5, prose(60) + " " + question.upper() + " " + prose(20)), (None, prose(60) + "\n" + question), (6, "too short"), (7, None), (8, ""),
    ]
    table = [(i, t, "en", "host", len(t or ""), k, "x", k) for k, (i, t) in enumerate(rows)]
    schema = "doc_id long, text string, lang string, source string, n_chars long, copy_id int, bad_key string, key int"
    spark.createDataFrame(table, schema).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([("q1", question), (None, "x")], "item_id string, text string").write.parquet(f"{scratch_dir}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = materialize(stage(spark, docs, scratch_dir), name)
        assert left.dtypes == docs.dtypes, name
        docs = left
    kept = sorted((r.text, r.n_chars) for r in docs.collect())
    # Of b and its near copy, the row that shares its id with another one comes first.
    wanted = [a, near_b, c, f"{d}\n{passage}\n  end", f"{e}\n\n{f}"]
    assert kept == sorted((t, len(t)) for t in wanted)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(wanted)


def plain_verdicts(rows):
    """Whether each (host, base_failed, suspect) is kept."""
    hosts = {}
    for host, _, suspect in rows:
        n, failed = hosts.get(host, (0, 0))
        hosts[host] = n + 1, failed + suspect
    total, mean = len(rows), sum(r[2] for r in rows) / len(rows)
    distance = sum(n * (failed / n - mean) ** 2 for n, failed in hosts.values())
    excess = (distance - len(hosts) * mean * (1 - mean)) / (total - len(hosts)) if total > len(hosts) else 0
    weight = max(mean * (1 - mean) / max(excess, 1e-4) - 1, 1)
    rate = {h: (failed + mean * weight) / (n + weight) for h, (n, failed) in hosts.items()}
    return [not base and not (suspect and rate[host] > 0.5) for host, base, suspect in rows]


def test_host_verdicts(spark):
    small = [(f"s{i}", False, i % 3 == 0) for i in range(300)]
    large = [("bad", False, i % 5 != 0) for i in range(60)] + [("good", i == 0, i % 9 == 0) for i in range(90)]
    for rows in (small, small + large, large, [(None, False, True), (None, False, False)]):
        table = spark.createDataFrame([(k, *r) for k, r in enumerate(rows)], "k int, host string, base_failed boolean, suspect boolean")
        kept = [r.kept for r in sorted(judge(table).collect(), key=lambda r: r.k)]
        assert kept == plain_verdicts(rows)
        if rows == small:
            assert all(kept)
        if rows == large:
            assert sum(kept) == 12 + 89


def test_page_languages_without_help_from_markup(spark, odd_dir, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet").where("lang is not null and length(text) > 300")
    taught, asked = docs.where("doc_id % 4 <> 0").select("text", "lang"), docs.where("doc_id % 4 = 0")
    pages = asked.selectExpr("doc_id AS page_id", "concat('http://', doc_id, '.test/') AS url", "concat('<p>', text) AS html")
    empty = spark.range(50).selectExpr("-1 - id AS page_id", "'http://empty.example/' AS url", "if(id % 2 = 0, '<html></html>', null) AS html")
    both = pages.unionByName(empty)
    found = {r.page_id: (r.lang, r.probability) for r in page_languages.identify_languages(both, taught).collect()}
    true = {r.doc_id: r.lang for r in asked.select("doc_id", "lang").collect()}
    assert sum(found[i][0] == lang for i, lang in true.items()) >= 0.97 * len(true)
    assert all(found[-1 - i][1] < 0.9 for i in range(50))
    shuffled = page_languages.identify_languages(both.orderBy("page_id", ascending=False).repartition(3), taught)
    again = {r.page_id: (r.lang, r.probability) for r in shuffled.collect()}
    assert {i: lang for i, (lang, _) in again.items()} == {i: lang for i, (lang, _) in found.items()}
    assert [again[i][1] for i in found] == pytest.approx([p for _, p in found.values()], rel=1e-3)
    assert page_languages.identify_languages(both.limit(0), taught).collect() == []
