"""Dump and link-graph jobs against their DuckDB check queries."""

from __future__ import annotations

import pytest

from linkrank.plans import dump
from tests.oracle import assert_same

CASES = [
    (dump.parsed_triples, dump.PARSE_TRIPLES_SQL, ["line_id"]),
    (dump.validated_lines, dump.VALIDATE_TRIPLE_LINES_SQL, ["line_id"]),
    (dump.extracted_edges, dump.EXTRACT_EDGES_SQL, ["line_id"]),
    (dump.edge_table, dump.DISTINCT_EDGES_SQL, ["src", "dst"]),
    (dump.file_summary, dump.DUMP_FILE_SUMMARY_SQL, ["file_name"]),
    (dump.predicate_summary, dump.PREDICATE_COUNTS_SQL, ["predicate"]),
    (dump.case_variants, dump.CASE_VARIANT_URLS_SQL, ["lower_url"]),
    (dump.adjacency_table, dump.ADJACENCY_LISTS_SQL, ["src"]),
    (dump.out_degrees, dump.OUT_DEGREE_SQL, ["src"]),
    (dump.in_degrees, dump.IN_DEGREE_SQL, ["dst"]),
    (dump.degree_histogram, dump.DEGREE_DISTRIBUTION_SQL, ["kind", "degree"]),
    (dump.dangling_pages, dump.DANGLING_VERTICES_SQL, ["url"]),
    (dump.unreferenced_pages, dump.UNREFERENCED_SOURCES_SQL, ["url"]),
    (dump.self_linking_pages, dump.SELF_LOOPS_SQL, ["url"]),
    (dump.mutual_links, dump.RECIPROCAL_LINKS_SQL, ["url_a", "url_b"]),
    (dump.restated_links, dump.REPEATED_EDGES_SQL, ["src", "dst"]),
    (dump.most_linked_pages, dump.TOP_IN_DEGREE_SQL, ["position"]),
    (dump.most_linking_pages, dump.TOP_OUT_DEGREE_SQL, ["position"]),
    (dump.link_graph_profile, dump.GRAPH_SUMMARY_SQL, None),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_dump_job_matches_check_query(spark, medium_dir, job, sql, key):
    assert_same(job(spark, medium_dir), medium_dir, sql, key)


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_dump_job_on_odd_rows(spark, odd_dir, job, sql, key):
    assert_same(job(spark, odd_dir), odd_dir, sql, key)
