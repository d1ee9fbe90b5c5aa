"""Personal data in texts: e-mail addresses, IP addresses, card and phone numbers.

Strict patterns with checks (number of digits, check digit, ranges) find what is certain.
Looser ones propose further spans, which may overlap: addresses written "name (at) host (dot)
com", phone numbers without a plus sign, card numbers with other separators. Boosted trees
score these by their form and what stands around them. The trees learn from the strict
patterns' own matches in the corpus, where the checks tell right from wrong. The lowest
score accepted is calibrated for each kind on matches that the trees have not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import materialize
from linkrank.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]

# The lookbehinds change no match: they only skip starts inside a run that has failed already.
STRICT = {
    "email": re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
    "ip": re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])+"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
EMAIL_AGAIN = re.compile(STRICT["email"].pattern.partition(")")[2])

AT, DOT = r"(?:\s?[\[({]\s?at\s?[\])}]\s?|@)", r"(?:\s?[\[({]\s?dot\s?[\])}]\s?|\.)"
LOOSE = {
    "email": re.compile(rf"(?<![\w.%+-])[\w.%+-]++{AT}[\w-]+(?:{DOT}[\w-]+)*", re.I),
    "number": re.compile(r"(?<![\w.,])[+(]?[0-9](?:[ ()./ -]{0,2}[0-9])+(?!\w)"),
}
# Words that announce each kind, in the four languages of the corpus.
CUES = {
    "email": re.compile(r"e-?mail|contact|kontakt|correo|courriel|write|schreib", re.I),
    "ip": re.compile(r"\bip\b|host|server|address|adresse|direcci", re.I),
    "card": re.compile(r"card|karte|carte|tarjeta|visa|master|credit|kredit", re.I),
    "phone": re.compile(r"phone|tel|call|fax|mobil|anruf|appel|llam", re.I),
}
CONTEXT = 30  # characters before a span in which a cue counts
FEATURES = [
    *[f"is_{kind}" for kind in KINDS], "n_digits", "check_digit", "n_groups", "longest_group", "largest_group",
    "n_separators", "n_dots", "n_chars", "joined_before", "joined_after", "cue",
]


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others, as on payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def only_digits(text: str) -> str:
    return "".join(re.findall("[0-9]", text))


def shaped(kind: str, match: str) -> bool:
    """Whether a strict match has the size of its kind, so that its check says something."""
    digits = len(only_digits(match))
    return {"card": 12 <= digits <= 19, "phone": 9 <= digits <= 15}.get(kind, True)


def valid(kind: str, match: str) -> bool:
    """Whether a strict match passes its kind's checks."""
    if kind == "ip":
        return all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match.split("."))
    return shaped(kind, match) and (kind != "card" or passes_luhn(only_digits(match)))


def strict_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of all strict matches, checked or not, leftmost and without overlap per kind."""
    for kind, pattern in STRICT.items():
        if kind == "email" and "@" not in text or kind == "phone" and "+" not in text:
            continue
        at = 0
        while found := pattern.search(text, at):
            yield kind, found.start(), found.end()
            at = found.end()
            # An address may begin right where the last one ended, in the middle of a run.
            while kind == "email" and (found := EMAIL_AGAIN.match(text, at)):
                yield kind, at, found.end()
                at = found.end()


def describe(kind: str, text: str, start: int, end: int) -> list[float]:
    """The features of a span read as ``kind``. Spellings of the same thing look alike."""
    span = re.sub(AT, "@", re.sub(DOT, ".", text[start:end], flags=re.I), flags=re.I)
    groups = re.findall("[0-9]+", span)
    digits = "".join(groups)
    before, after = text[start - 1 : start] if start else " ", text[end : end + 1] or " "
    host = span.rpartition("@")[2] if kind == "email" else span
    cue = CUES[kind].search(text[max(0, start - CONTEXT) : start]) is not None
    features = [
        *[kind == k for k in KINDS], len(digits), bool(digits) and passes_luhn(digits), len(groups),
        max(map(len, groups), default=0), min(int(max((g[-4:] for g in groups), key=int, default="0")), 9999),
        len(span) - len(digits), host.count("."), min(len(span), 100), before.isalnum(), after.isalnum(), cue,
    ]
    return list(map(float, features))


def propose(text: str, certain: list[tuple[str, int, int]]) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of loosely matching spans that touch no ``certain`` one; they may overlap."""
    taken = sorted((start, end) for _, start, end in certain)
    for name, pattern in LOOSE.items():
        if name == "email" and "@" not in text and not re.search(r"[\[({]\s?at\s?[\])}]", text, re.I):
            continue
        i = 0
        for found in pattern.finditer(text):
            start, end = found.span()
            while i < len(taken) and taken[i][1] <= start:
                i += 1
            if any(a < end and b > start for a, b in taken[i : i + 4]):
                continue
            if name == "email":
                yield "email", start, end
            elif 9 <= len(only_digits(found.group())) <= 19:
                yield "card", start, end
                yield "phone", start, end


SPAN = "struct<kind:string,start:int,end:int>"
FOUND = f"row long, doc_id long, base array<{SPAN}>, examples array<struct<features:array<double>,label:double>>, proposed array<struct<kind:string,start:int,end:int,features:array<double>>>"


def find_candidates(docs: DataFrame) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): certain spans, examples for the trees, and proposed spans.

    Every strict match is an example of its own kind, and of the other kinds of number a
    wrong one.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    features = pa.field("features", pa.list_(pa.float64()))
    types = [pa.list_(t) for t in (span, pa.struct([features, ("label", pa.float64())]), pa.struct([*span, features]))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for value in batch.column(2):
                text = value.as_py() or ""
                matches = [m for m in strict_matches(text) if shaped(m[0], text[m[1] : m[2]])]
                base = [m for m in matches if valid(m[0], text[m[1] : m[2]])]
                examples = [
                    {"features": describe(kind, text, start, end), "label": float(kind == own and (own, start, end) in base)}
                    for own, start, end in matches
                    for kind in KINDS
                    if kind == own or "email" not in (kind, own)
                ]
                base.sort(key=lambda m: (m[1], KINDS.index(m[0])))
                proposed = [(*m, describe(*m[:1], text, *m[1:])) for m in propose(text, base)]
                rows.append((base, examples, proposed))
            as_dicts = lambda spans, names: [dict(zip(names, s, strict=True)) for s in spans]
            names = ["kind", "start", "end", "features"]
            lists = [[as_dicts(r[0], names[:3]) for r in rows], [r[1] for r in rows], [as_dicts(r[2], names) for r in rows]]
            arrays = [*batch.columns[:2], *(pa.array(x, t) for x, t in zip(lists, types, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, ["row", "doc_id", "base", "examples", "proposed"])

    # The ids are written with the results, so they stay the same from then on.
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, FOUND)


def accept(found: DataFrame, precision: float) -> DataFrame:
    """(row, kind, start, end, score) of the proposed spans that the trees accept.

    Strict matches with equal features are one example with their number as its weight. Three
    quarters of these, by a hash of the features, teach the trees, and the others are held out.
    A kind's threshold is the lowest score from which on at least ``precision`` of the held-out matches
    are right. A kind without such a score accepts nothing.
    """
    alike = found.select(F.inline("examples")).groupBy("features", "label").agg(F.count("*").cast("double").alias("weight"))
    examples = materialize(alike.withColumn("vector", array_to_vector("features")), "span-examples")
    held_out = F.pmod(F.xxhash64("features"), F.lit(4)) == 0
    kinds = examples.where(~held_out).select("label").distinct().collect()  # two rows
    proposed = found.select("row", F.inline("proposed"))
    if len(kinds) < 2:
        return proposed.select("row", "kind", "start", "end", F.lit(0.0).alias("score")).limit(0)
    learner = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=10, maxDepth=4, seed=7)
    model = learner.fit(examples.where(~held_out))
    scored = lambda df: model.transform(df).withColumn("score", F.round(F.get(vector_to_array("probability"), F.lit(1)), 3))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.array_position(F.slice("features", 1, len(KINDS)), 1.0).cast("int"))
    # At most 1,001 scores per kind.
    tried = scored(examples.where(held_out)).groupBy(kind.alias("kind"), "score").agg(
        F.sum("weight").alias("n"), F.sum(F.col("label") * F.col("weight")).alias("right")
    )
    thresholds = {}
    seen: dict[str, tuple[float, float]] = {}
    for name, score, n, right in sorted(tried.select("kind", "score", "n", "right").collect(), key=lambda r: -r["score"]):
        total, good = seen.get(name, (0, 0))
        seen[name] = total, good = total + n, good + right
        if good >= precision * total:
            thresholds[name] = score
    limit = F.coalesce(*[F.when(F.col("kind") == name, F.lit(score)) for name, score in thresholds.items()], F.lit(2.0))
    vectors = proposed.withColumn("vector", array_to_vector("features"))
    return scored(vectors).where(F.col("score") >= limit).select("row", "kind", "start", "end", "score")


def find_personal_data(docs: DataFrame, precision: float = 0.98) -> DataFrame:
    """doc_id, ``base`` (the certain spans) and ``spans`` (all) of each row of ``docs`` (doc_id, text).

    A span has a kind, a start and an end in characters. Of accepted spans that overlap, the
    one with the best score stays. Null and empty texts have no spans. Each row is searched
    by itself, so repeated and missing doc_ids change nothing; other columns are ignored.
    Without both right and wrong strict matches to learn from, only certain spans are found.
    """
    found = materialize(find_candidates(docs), "personal-data")
    accepted = accept(found, precision)
    ranked = F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("worse"), "start", "end", "kind")))
    more = accepted.groupBy("row").agg(ranked.alias("more"))
    clear = lambda kept, x: ~F.exists(kept, lambda y: (y["start"] < x["end"]) & (y["end"] > x["start"]))
    plain = lambda x: F.struct(x["kind"].alias("kind"), x["start"].alias("start"), x["end"].alias("end"))
    chosen = F.aggregate(
        "more", F.array().cast(f"array<{SPAN}>"), lambda kept, x: F.when(clear(kept, x), F.array_append(kept, plain(x))).otherwise(kept)
    )
    added = F.coalesce(chosen, F.array().cast(f"array<{SPAN}>"))
    return found.select("row", "doc_id", "base").join(more, "row", "left").select("doc_id", "base", F.concat("base", added).alias("spans"))


def redact(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each span replaced by its kind in brackets; of overlapping spans one mark stays."""
    parts, at = [], 0
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], f"[{kind}]"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of the certain spans, and all spans."""
    order = F.array(*map(F.lit, KINDS))
    keyed = lambda x: F.struct(
        x["start"].alias("start"), F.array_position(order, x["kind"]).alias("place"), x["end"].alias("end"), x["kind"].alias("kind")
    )
    shown = lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))
    listed = lambda spans: F.array_join(F.transform(F.array_sort(F.transform(spans, keyed)), shown), ",")
    count = lambda kind: F.size(F.filter("base", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", *map(count, KINDS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))
