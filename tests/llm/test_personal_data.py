"""Personal data against the patterns applied plainly. All personal data here is made up."""

from __future__ import annotations

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import personal_data
from linkrank.llm.personal_data import document_personal_data, find_personal_data, passes_luhn, redact, strict_matches, valid

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text):
    found = []
    for place, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if kind == "ip" and max(map(int, m.group().split("."))) > 255:
                continue
            if kind == "card" and not (12 <= len(digits) <= 19 and passes_luhn(digits)) or kind == "phone" and not 9 <= len(digits) <= 15:
                continue
            found.append((m.start(), place, m.end(), kind))
    return [(kind, start, end) for start, _, end, kind in sorted(found)]


def shown(spans):
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


@pytest.mark.parametrize("scale", ["odd", "sf0.1"])
def test_all_documents(spark, data_root, scale):
    docs = spark.read.parquet(f"{data_root}/{scale}/documents.parquet").select("doc_id", "text").collect()
    found = document_personal_data(spark, f"{data_root}/{scale}").collect()
    assert len(found) == len(docs)
    by_id = {r["doc_id"]: r for r in found}
    for doc_id, text in docs:
        spans, row = plain_spans(text), by_id[doc_id]
        assert [row[f"n_{kind}"] for kind in PATTERNS] == [sum(k == kind for k, _, _ in spans) for kind in PATTERNS]
        assert row["base_sha256"] == hashlib.sha256(shown(spans).encode()).hexdigest()
        assert {shown([s]) for s in spans} <= set(row["spans"].split(","))


@settings(max_examples=500, deadline=None)
@given(st.text("a1.@+- ()", max_size=40))
def test_strict_matches(text):
    found = [m for m in strict_matches(text) if valid(m[0], text[m[1] : m[2]])]
    assert sorted(found) == sorted(plain_spans(text))


def luhn_number(seed):
    """A made-up card number."""
    digits = f"{4000_0000_0000_000 + seed * 7_919_777_777 % 10**12:015d}"
    return next(digits + str(c) for c in range(10) if passes_luhn(digits + str(c)))


def test_other_spellings_are_learnt(spark):
    """Cards and addresses in unusual spelling are found, numbers with a wrong check digit are not."""
    rows = []
    for i in range(400):
        card, phone = luhn_number(i), f"+44 20 {7000 + i} {1000 + i}"
        wrong = card[:-1] + str((int(card[-1]) + 1) % 10)
        rows.append((i, f"Pay by card {card} or {wrong}, call {phone}, write to m{i}@mail.example.org, user{i}@local from 10.0.{i % 256}.7."))
    card, wrong = luhn_number(977), str(int(luhn_number(977)) + 1)
    dotted = lambda digits: "/".join(digits[i : i + 4] for i in range(0, 16, 4))
    odd = f"Card {dotted(card)}, not {dotted(wrong)}; write to jo (at) mail (dot) example (dot) org"
    rows += [(1000, odd), (1001, ""), (1002, None), (1003, "Only words " * 40_000), (None, odd), (None, odd)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row string")
    found = find_personal_data(table).collect()
    assert len(found) == len(rows)
    texts = [(r["doc_id"], {odd[s["start"] : s["end"]] for s in r["spans"]}) for r in found if r["doc_id"] in (1000, None)]
    assert len(texts) == 3
    for _, spans in texts:
        assert dotted(card) in spans and dotted(wrong) not in spans
        assert "jo (at) mail (dot) example (dot) org" in spans
    assert all(r["spans"] == [] for r in found if r["doc_id"] in (1001, 1002, 1003))
    assert find_personal_data(table.limit(0)).collect() == []


def test_redact():
    assert redact("call +1 555 now", [("phone", 5, 11), ("card", 6, 11)]) == "call [phone] now"


def test_all_matches_teach_the_trees(spark, monkeypatch):
    """However many matches there are, each one counts. The features are made up."""
    learnt = []
    monkeypatch.setattr(personal_data, "materialize", lambda df, name: learnt.append(df.cache()) or learnt[-1])
    n = 60_000
    example = lambda label: f"named_struct('features', transform(sequence(1, 15), x -> double(x = 3 or x = 6 and {label})), 'label', double({label}))"
    found = spark.range(n).selectExpr(
        "id as row", f"array({example('true')}, {example('false')}) as examples",
        "cast(array() as array<struct<kind:string,start:int,end:int,features:array<double>>>) as proposed",
    )
    assert personal_data.accept(found, 0.98).collect() == []
    assert learnt[0].groupBy().sum("weight").first()[0] == 2 * n
