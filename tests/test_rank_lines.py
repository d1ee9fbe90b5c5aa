"""Hand-built rank files with the dirty cases the parser must handle."""

from __future__ import annotations

import math

from linkrank.operators import rankfiles as rf

# Made-up rank file lines for the test: (path, line_no, value).
LINES = [
    ("out/b/compact/part-00000", 1, "(<u/Paris,_Texas>,2.5)"),
    ("out/b/compact/part-00001", 1, "(<u/M_(planet)>,3.0)"),
    ("out/b/compact/part-00001", 2, "  (<u/E>,3.6794E0)  "),
    ("out/b/tuple/part-00000", 1, "('<u/A>', 1.5)"),
    ("out/b/tuple/part-00000", 2, "(\"<u/O'Neil>\", 0.5)"),
    ("out/b/tuple/part-00000", 3, ""),
    ("out/b/tsv/part-00000", 1, "<u/B>\t2.0"),
    ("out/b/tsv/part-00000", 2, "<u/A>\t2.0"),
    ("out/b/tsv/part-00000", 3, "<u/C>\toops"),
    ("out/b/tsv/part-00000", 4, "<u/D>\tnan"),
    ("out/b/tsv/part-00000", 5, "<u/F>\t-inf"),
    ("out/b/stray.txt", 1, "(<u/Z>,9.0)"),
]
FILES = [
    ("out/b/compact/part-00000", 10, "2026-10-01 00:00:00"),
    ("out/b/empty/_SUCCESS", 0, "2026-10-01 00:00:00"),
    ("out/b/stray.txt", 12, "2026-10-01 00:00:00"),
]


def _tables(spark):
    lines = spark.createDataFrame(
        [(i, p, n, v) for i, (p, n, v) in enumerate(LINES)], "line_id bigint, path string, line_no bigint, value string"
    )
    files = spark.createDataFrame(FILES, "path string, n_bytes bigint, written_at string").selectExpr(
        "path", "n_bytes", "cast(written_at as timestamp) as written_at"
    )
    return lines, files


def test_best_per_run(spark):
    lines, files = _tables(spark)
    got = {r.run: (r.url, r.rank) for r in rf.best_per_run(lines, files).collect()}
    assert got == {
        "out/b/compact": ("u/E", 3.6794),
        "out/b/tuple": ("u/A", 1.5),
        "out/b/tsv": ("u/A", 2.0),
        "out/b/empty": (None, None),
    }


def test_pair_and_tsv_parsing(spark):
    lines, _ = _tables(spark)
    pairs = {r.line_id: (r.url, r.rank) for r in rf.parse_rank_pairs(lines).collect()}
    assert pairs[0] == ("u/Paris,_Texas", 2.5)
    assert pairs[1] == ("u/M_(planet)", 3.0)
    assert pairs[4] == ("u/O'Neil", 0.5)
    tsv = {r.line_id: (r.url, r.rank) for r in rf.parse_rank_tsv(lines).collect()}
    assert tsv[8] == ("u/C", None)
    assert math.isnan(tsv[9][1])
    assert tsv[10][1] == float("-inf")
    assert 11 in pairs and 0 not in tsv


def test_resource_prefix(spark):
    lines, _ = _tables(spark)
    got = [(r.link, r.rank) for r in rf.resource_ranks(lines, "u/").collect()]
    assert got == [("A", 1.5)]


def test_health_counts(spark):
    lines, files = _tables(spark)
    got = {r.run: r for r in rf.run_health(lines, files).collect()}
    tsv = got["out/b/tsv"]
    assert (tsv.n_lines, tsv.n_valid, tsv.n_invalid, tsv.format) == (5, 2, 3, "tsv")
    assert got["out/b/tuple"].n_blank == 1 and got["out/b/tuple"].format == "tuple"
    assert got["out/b/compact"].n_files == 1 and got["out/b/compact"].n_bytes == 10
    assert got["out/b/empty"].n_files == 0 and got["out/b/empty"].format is None
