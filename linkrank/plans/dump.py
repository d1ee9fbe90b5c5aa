"""Jobs over the link-dump lines table (``triple_lines``).

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants restate the same result in DuckDB SQL for testing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.functions.tokens import strip_ascii, triple_tokens
from linkrank.operators import graph
from linkrank.operators.triples import (
    dump_edges,
    edges_of_tokens,
    extract_edges,
    parse_triples,
    tokenized_lines,
    triples,
    validate_triple_lines,
)
from linkrank.plans.sql import TOKENS_CTE, TRIPLES_CTE, rank_ctes
from linkrank.session import materialize, work_dir
from linkrank.sources.tables import read_table

TABLE = "triple_lines"


def dump_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, TABLE)


def links_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct link set of the whole dump."""
    return graph.distinct_edges(dump_edges(dump_lines(spark, data_dir)))


def stored_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct link set written once as a table, for jobs that read it several times."""
    return materialize(links_of(spark, data_dir), "links")


def parsed_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line split into subject, predicate and object (NULL where missing)."""
    return parse_triples(dump_lines(spark, data_dir))


PARSE_TRIPLES_SQL = f"""WITH {TOKENS_CTE}
SELECT line_id, t[1] AS subject, t[2] AS predicate, t[3] AS object FROM tok"""


def validated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify every line; write a clean table of ok triples and a quarantine table.

    Returns both written tables together: one row per line with its status.
    """
    checked = validate_triple_lines(dump_lines(spark, data_dir)).persist()
    root = work_dir(spark, "validated")
    clean = checked.where(F.col("status") == "ok")
    quarantine = checked.where(F.col("status") != "ok").select("line_id", "status")
    clean.write.mode("errorifexists").parquet(f"{root}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{root}/quarantine")
    checked.unpersist()
    back_clean = spark.read.parquet(f"{root}/clean")
    back_bad = spark.read.parquet(f"{root}/quarantine")
    return back_clean.unionByName(back_bad, allowMissingColumns=True).select(
        "line_id", "status", "subject", "predicate", "object"
    )


VALIDATE_TRIPLE_LINES_SQL = r"""WITH s AS (
  SELECT line_id, regexp_replace(value, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS v FROM triple_lines
), p AS (
  SELECT line_id, v, regexp_split_to_array(v, '[ \t\n\r\x0B\f]+') AS t FROM s
), c AS (
  SELECT line_id, t, CASE
    WHEN v = '' THEN 'blank'
    WHEN starts_with(v, '#') THEN 'comment'
    WHEN len(t) >= 3 AND starts_with(t[3], '"') THEN 'literal'
    WHEN len(t) < 3 THEN 'short'
    WHEN len(t) = 4 AND t[4] = '.'
      AND list_bool_and([starts_with(x, '<') AND ends_with(x, '>')
                         AND NOT regexp_matches(x, '[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]')
                         FOR x IN t[1:3]])
      THEN 'ok'
    ELSE 'malformed' END AS status
  FROM p
)
SELECT line_id, status,
  CASE WHEN status = 'ok' THEN t[1] END AS subject,
  CASE WHEN status = 'ok' THEN t[2] END AS predicate,
  CASE WHEN status = 'ok' THEN t[3] END AS object
FROM c"""


def extracted_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """``(line_id, src, dst)`` for every line that gives a triple, repeats kept."""
    return extract_edges(triples(dump_lines(spark, data_dir)))


EXTRACT_EDGES_SQL = f"""WITH {TRIPLES_CTE}
SELECT line_id, subject AS src, object AS dst FROM trip"""


def edge_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The distinct link set, written as a Parquet table for later jobs and read back."""
    return materialize(links_of(spark, data_dir), "edges", path)


DISTINCT_EDGES_SQL = f"WITH {TRIPLES_CTE}\nSELECT src, dst FROM e"


def file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dump file: lines, blank lines, comment lines, triple lines and distinct links."""
    lines = dump_lines(spark, data_dir)
    stripped = strip_ascii("value")
    t = triple_tokens("value")
    counts = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count(F.when(stripped == "", 1)).alias("n_blank"),
        F.count(F.when(stripped.startswith("#"), 1)).alias("n_comment"),
        F.count(F.when(F.size(t) >= 3, 1)).alias("n_triples"),
    )
    per_file_links = (
        edges_of_tokens(tokenized_lines(lines, keep=("file_name",)), keep=("file_name",))
        .distinct()
        .groupBy("file_name")
        .agg(F.count(F.lit(1)).alias("n_edges"))
    )
    return counts.join(per_file_links, "file_name", "left").select(
        "file_name", "n_lines", "n_blank", "n_comment", "n_triples",
        F.coalesce("n_edges", F.lit(0)).alias("n_edges"),
    )


DUMP_FILE_SUMMARY_SQL = r"""WITH base AS (
  SELECT file_name, regexp_split_to_array(value, '[ \t\n\r\x0B\f]+') AS t,
         regexp_replace(value, '^[ \t\n\r\x0B\f]+|[ \t\n\r\x0B\f]+$', '', 'g') AS v
  FROM triple_lines
),
ed AS (SELECT file_name, count(*) AS n_edges FROM
       (SELECT DISTINCT file_name, t[1] AS s, t[3] AS o FROM base WHERE len(t) >= 3) GROUP BY file_name)
SELECT file_name, count(*) AS n_lines,
  count(*) FILTER (WHERE v = '') AS n_blank,
  count(*) FILTER (WHERE starts_with(v, '#')) AS n_comment,
  count(*) FILTER (WHERE len(t) >= 3) AS n_triples,
  coalesce(any_value(ed.n_edges), 0) AS n_edges
FROM base LEFT JOIN ed USING (file_name) GROUP BY file_name"""


def predicate_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per predicate token: lines giving a triple with it, and distinct links among them."""
    per_link = triples(dump_lines(spark, data_dir), keep=()).groupBy("predicate", "subject", "object").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_link.groupBy("predicate").agg(
        F.sum("n").alias("n_lines"), F.count(F.lit(1)).alias("n_edges")
    )


PREDICATE_COUNTS_SQL = f"""WITH {TRIPLES_CTE}
SELECT predicate, count(*) AS n_lines, count(DISTINCT (subject, object)) AS n_edges
FROM trip GROUP BY predicate"""


def case_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resources whose url spellings differ only in letter case."""
    t = triples(dump_lines(spark, data_dir), keep=())
    urls = t.select(F.explode(F.array("subject", "object")).alias("url")).distinct()
    return (
        urls.groupBy(F.lower("url").alias("lower_url"))
        .agg(F.count(F.lit(1)).alias("n_variants"), F.sort_array(F.collect_list("url")).alias("variants"))
        .where(F.col("n_variants") >= 2)
    )


CASE_VARIANT_URLS_SQL = f"""WITH {TRIPLES_CTE},
u AS (SELECT subject AS url FROM trip UNION SELECT object FROM trip)
SELECT lower(url) AS lower_url, count(*) AS n_variants, list_sort(list(url)) AS variants
FROM u GROUP BY lower(url) HAVING count(*) >= 2"""


def adjacency_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """One sorted neighbour list per source, kept as a table for ranking rounds."""
    return materialize(graph.adjacency(links_of(spark, data_dir)), "adjacency", path)


ADJACENCY_LISTS_SQL = f"""WITH {TRIPLES_CTE}
SELECT src, list_sort(list(dst)) AS neighbors FROM e GROUP BY src"""


def out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.out_degree(links_of(spark, data_dir))


OUT_DEGREE_SQL = f"WITH {TRIPLES_CTE}\nSELECT src, deg AS out_degree FROM d"


def in_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.in_degree(links_of(spark, data_dir))


IN_DEGREE_SQL = f"WITH {TRIPLES_CTE}\nSELECT dst, count(*) AS in_degree FROM e GROUP BY dst"


def degree_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.degree_distribution(links_of(spark, data_dir))


DEGREE_DISTRIBUTION_SQL = f"""WITH {TRIPLES_CTE},
i AS (SELECT dst, count(*) AS deg FROM e GROUP BY dst)
SELECT 'out' AS kind, deg AS degree, count(*) AS n_vertices FROM d GROUP BY deg
UNION ALL
SELECT 'in', deg, count(*) FROM i GROUP BY deg"""


def dangling_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.dangling_vertices(links_of(spark, data_dir))


DANGLING_VERTICES_SQL = f"""WITH {TRIPLES_CTE}
SELECT dst AS url, count(*) AS in_degree FROM e
WHERE dst NOT IN (SELECT src FROM d) GROUP BY dst"""


def unreferenced_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.unreferenced_sources(links_of(spark, data_dir))


UNREFERENCED_SOURCES_SQL = f"""WITH {TRIPLES_CTE}
SELECT src AS url, deg AS out_degree FROM d WHERE src NOT IN (SELECT dst FROM e)"""


def self_linking_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.self_loops(links_of(spark, data_dir))


SELF_LOOPS_SQL = f"""WITH {TRIPLES_CTE}
SELECT e.src AS url, d.deg AS out_degree FROM e JOIN d USING (src) WHERE e.src = e.dst"""


def mutual_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.reciprocal_links(links_of(spark, data_dir))


RECIPROCAL_LINKS_SQL = f"""WITH {TRIPLES_CTE}
SELECT a.src AS url_a, a.dst AS url_b FROM e a JOIN e b ON a.src = b.dst AND a.dst = b.src
WHERE a.src < a.dst"""


def restated_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return graph.repeated_edges(triples(dump_lines(spark, data_dir), keep=()))


REPEATED_EDGES_SQL = f"""WITH {TRIPLES_CTE}
SELECT subject AS src, object AS dst, count(*) AS n_lines, count(DISTINCT predicate) AS n_predicates
FROM trip GROUP BY subject, object HAVING count(*) >= 2"""


def most_linked_pages(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return graph.top_in_degree(links_of(spark, data_dir), k)


TOP_IN_DEGREE_SQL = f"""WITH {TRIPLES_CTE},
i AS (SELECT dst AS url, count(*) AS in_degree FROM e GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, url) AS INTEGER) AS position, url, in_degree
FROM i ORDER BY in_degree DESC, url LIMIT 20"""


def most_linking_pages(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return graph.top_out_degree(links_of(spark, data_dir), k)


TOP_OUT_DEGREE_SQL = f"""WITH {TRIPLES_CTE}
SELECT CAST(row_number() OVER (ORDER BY deg DESC, src) AS INTEGER) AS position, src, deg AS out_degree
FROM d ORDER BY deg DESC, src LIMIT 10"""


def link_graph_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: lines, triples, links, sources, unreferenced, dangling, self-loops, ranked.

    Line counts are plain counts over the dump; the rest reads the written link
    table: one aggregate over links, one over pages, and the pages still ranked.
    """
    tokenized = tokenized_lines(dump_lines(spark, data_dir))
    links = materialize(graph.distinct_edges(edges_of_tokens(tokenized)), "links")
    n = F.count(F.lit(1))
    parts = [
        tokenized.agg(n.alias("n_lines"), F.count_if(F.size("_t") >= 3).alias("n_triples")),
        links.agg(n.alias("n_edges"), F.count_if(F.col("src") == F.col("dst")).alias("n_self_loops")),
        graph.page_degrees(links).agg(
            F.count_if(F.col("out_degree") > 0).alias("n_sources"),
            F.count_if(F.col("in_degree") == 0).alias("n_unreferenced"),
            F.count_if(F.col("out_degree") == 0).alias("n_dangling"),
        ),
        graph.pages_ranked_after(links, 3).agg(n.alias("n_ranked")),
    ]
    counts = {name: value for part in parts for name, value in part.first().asDict().items()}
    schema = (
        "n_lines bigint, n_triples bigint, n_edges bigint, n_sources bigint, "
        "n_unreferenced bigint, n_dangling bigint, n_self_loops bigint, n_ranked bigint"
    )
    return spark.createDataFrame([counts], schema)


GRAPH_SUMMARY_SQL = f"""WITH {TRIPLES_CTE},
{rank_ctes(3)}
SELECT (SELECT count(*) FROM triple_lines) AS n_lines,
  (SELECT count(*) FROM trip) AS n_triples,
  (SELECT count(*) FROM e) AS n_edges,
  (SELECT count(*) FROM d) AS n_sources,
  (SELECT count(*) FROM d WHERE src NOT IN (SELECT dst FROM e)) AS n_unreferenced,
  (SELECT count(DISTINCT dst) FROM e WHERE dst NOT IN (SELECT src FROM d)) AS n_dangling,
  (SELECT count(*) FROM e WHERE src = dst) AS n_self_loops,
  (SELECT count(*) FROM r3) AS n_ranked"""


def distinct_url_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct subjects and objects (about 0.5% standard error)."""
    t = triples(dump_lines(spark, data_dir), keep=())
    urls = t.select(F.explode(F.array("subject", "object")).alias("url"))
    return urls.agg(F.approx_count_distinct("url", rsd).cast("double").alias("n_urls"))


def in_degree_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate in-degree quantiles 0.5, 0.9, 0.99, 0.999 (rank error 1/accuracy)."""
    qs = [0.5, 0.9, 0.99, 0.999]
    ind = graph.in_degree(links_of(spark, data_dir))
    est = ind.agg(F.percentile_approx("in_degree", qs, accuracy).alias("v"))
    return est.select(
        F.posexplode("v").alias("i", "in_degree")
    ).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("in_degree").cast("bigint").alias("in_degree"),
    )


def top_targets_estimate(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """About the ``k`` most-linked pages, from a sample of the distinct links."""
    lines = dump_lines(spark, data_dir)  # counted from the file footers
    return graph.sampled_top_targets(dump_edges(lines), lines.count(), k)
