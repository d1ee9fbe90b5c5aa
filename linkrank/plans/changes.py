"""Jobs over the live link-change feed (``link_changes``), batch and streaming.

Each public function takes ``(spark, data_dir)`` and returns a DataFrame; the
``*_SQL`` constants restate the result in DuckDB SQL for testing. Streaming
jobs read the table as a stream, run until all available input is processed
and return the table they maintain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.operators import changes as ch
from linkrank.operators.history import link_spans, read_history, write_history
from linkrank.operators.page_keys import keyed_tables, with_urls
from linkrank.operators.ranking import pagerank
from linkrank.operators.topk import number_all
from linkrank.plans.dump import links_of, stored_links
from linkrank.plans.rankfiles import PARSED_LINES_CTE
from linkrank.plans.sql import TRIPLES_CTE, rank_ctes, ranked_sql
from linkrank.session import materialize, work_dir
from linkrank.sources.sinks import can_be_stated, dump_lines, write_dump
from linkrank.sources.tables import read_table, stream_table
from linkrank.streaming import changes as sc
from linkrank.streaming import dump as sd
from linkrank.streaming import rankfiles as sr


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "link_changes")


# DuckDB: the deciding change of every changed link, and the merged present link set.
MERGED_CTE = TRIPLES_CTE + """,
c AS (SELECT DISTINCT * FROM link_changes),
last AS (SELECT src, dst, arg_max(action, (event_ts, change_id)) AS action,
                arg_max(change_id, (event_ts, change_id)) AS change_id,
                max(event_ts) AS event_ts
         FROM c GROUP BY src, dst),
cur AS (SELECT e.src, e.dst, 'dump' AS origin FROM e ANTI JOIN last USING (src, dst)
        UNION ALL SELECT src, dst, 'change' FROM last WHERE action = 'add')"""


def merge_into_link_table(spark: SparkSession, root: str, changes: DataFrame, batch_id: int) -> DataFrame:
    """Merge raw changes into the link table under ``root`` as its batch ``batch_id``, and return it.

    Added links are inserted and removed ones become tombstones. Only the changes are
    written, whatever the size of the table; merging them again leaves it unchanged.
    """
    sc.add_link_rows(changes, root, batch_id)
    return sc.link_state_view(spark, root)


def merged_link_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The present links, with their origin, once the change feed is merged into the dump's link table."""
    root = work_dir(spark, "merged-links")
    sc.start_link_table(links_of(spark, data_dir), root)
    merged = merge_into_link_table(spark, root, _changes(spark, data_dir), 0)
    return ch.present_links(merged).select("src", "dst", "origin")


MERGE_CHANGES_INTO_EDGES_SQL = f"WITH {MERGED_CTE}\nSELECT src, dst, origin FROM cur"


def link_history(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Every span of time in which a link was present, from the dump and the change feed.

    The spans are written as a table first; ``linkrank.operators.history.links_as_of`` reads
    the links of one moment from it.
    """
    out = path or work_dir(spark, "link-history")
    write_history(link_spans(links_of(spark, data_dir), _changes(spark, data_dir)), out)
    return read_history(spark, out)


LINK_HISTORY_SQL = f"""WITH {TRIPLES_CTE},
c AS (SELECT src, dst, event_ts::TIMESTAMP AS ts, arg_max(action, change_id) AS action
      FROM link_changes WHERE action IN ('add', 'remove') GROUP BY 1, 2, 3
      UNION ALL SELECT src, dst, NULL, 'add' FROM e),
t AS (SELECT *, lag(action, 1, 'remove') OVER (PARTITION BY src, dst ORDER BY ts NULLS FIRST) AS before FROM c),
s AS (SELECT src, dst, action, ts AS valid_from,
             lead(ts) OVER (PARTITION BY src, dst ORDER BY ts NULLS FIRST) AS valid_to
      FROM t WHERE action <> before)
SELECT src, dst, valid_from, valid_to FROM s WHERE action = 'add'"""


LINK_PREDICATE = "<http://data.example.org/ontology/linksTo>"


def updated_dump(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the current links as a new link dump, and return its numbered lines ``(line_no, value)``.

    The dump is written to the new folder ``path``, and links that can't be stated as a line
    to the table ``<path>-left-out``.
    """
    out = path or work_dir(spark, "updated-dump")
    merged = ch.merge_link_rows(ch.base_link_table(links_of(spark, data_dir)), ch.change_rows(_changes(spark, data_dir)))
    links = materialize(ch.present_links(merged).select("src", "dst"), "current-links")
    write_dump(links, out, LINK_PREDICATE).write.mode("errorifexists").parquet(f"{out}-left-out")
    # Numbered from the table of links, as unpacking the files takes far longer.
    lines = dump_lines(links.where(can_be_stated()), LINK_PREDICATE)
    return number_all(lines, [F.asc("value")], "line_no").select("line_no", "value")


UPDATED_DUMP_SQL = rf"""WITH {MERGED_CTE},
l AS (SELECT src || ' {LINK_PREDICATE} ' || dst || ' .' AS value FROM cur
      WHERE src <> '' AND dst <> '' AND NOT regexp_matches(src || dst, '[ \t\n\r\x0B\f]'))
SELECT row_number() OVER (ORDER BY value) AS line_no, value FROM l"""


def ranks_after_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-round ranks over the dump's links with the change feed applied."""
    merged = ch.merge_link_rows(ch.base_link_table(links_of(spark, data_dir)), ch.change_rows(_changes(spark, data_dir)))
    return pagerank(ch.present_links(merged).select("src", "dst"), 3)


RANK_AFTER_CHANGES_SQL = (
    f"WITH {MERGED_CTE},\nce AS (SELECT src, dst FROM cur),\n"
    "cd AS (SELECT src, count(*) AS deg FROM ce GROUP BY src),\n"
    f"{rank_ctes(3, 'ce', 'cd')}\nSELECT url, rank FROM r3"
)


def rank_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per page, its three-round rank over the dump and after the change feed is applied.

    ``(url, rank_before, rank_after, delta)``; a page ranked on one side only
    has NULL on the other and a NULL delta.
    """
    (links, changes), pages = keyed_tables(stored_links(spark, data_dir), _changes(spark, data_dir))
    before = pagerank(links, 3, stored=True).withColumnRenamed("rank", "rank_before")
    merged = ch.merge_link_rows(ch.base_link_table(links), ch.change_rows(changes))
    after = pagerank(ch.present_links(merged).select("src", "dst"), 3).withColumnRenamed("rank", "rank_after")
    return with_urls(before.join(after, "url", "full_outer"), pages).select(
        "url", "rank_before", "rank_after", (F.col("rank_after") - F.col("rank_before")).alias("delta")
    )


RANK_SHIFT_AFTER_CHANGES_SQL = (
    f"WITH {MERGED_CTE},\nce AS (SELECT src, dst FROM cur),\n"
    "cd AS (SELECT src, count(*) AS deg FROM ce GROUP BY src),\n"
    f"{rank_ctes(3)},\n{rank_ctes(3, 'ce', 'cd', 'a')}\n"
    "SELECT coalesce(r3.url, a3.url) AS url, r3.rank AS rank_before, a3.rank AS rank_after, "
    "a3.rank - r3.rank AS delta FROM r3 FULL OUTER JOIN a3 ON r3.url = a3.url"
)


def link_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per linking page: add and remove changes, and links the feed added or took away.

    ``(src, n_adds, n_removes, n_links_added, n_links_removed)``: distinct
    change ids by action, links present after the feed that the dump lacked,
    and dump links absent after the feed. One row per page the feed touches.
    Every count comes from one grouping by page over rows keyed by link, so a
    page with a huge share of the changes costs one partial row per task.
    """
    changes = _changes(spark, data_dir)
    links = stored_links(spark, data_dir)
    merged = ch.merge_link_rows(ch.base_link_table(links), ch.change_rows(changes))
    base_flag = links.select("src", "dst", F.lit(True).alias("in_dump"))
    state = merged.join(base_flag, ["src", "dst"], "left").where(F.col("last").isNotNull())
    present = F.col("last.action") == "add"
    in_dump = F.coalesce(F.col("in_dump"), F.lit(False))
    flips = state.select(
        "src",
        F.lit(0).cast("bigint").alias("adds"),
        F.lit(0).cast("bigint").alias("removes"),
        (present & ~in_dump).cast("bigint").alias("added"),
        (~present & in_dump).cast("bigint").alias("removed"),
    )
    actions = changes.select("src", "change_id", "action").distinct().select(
        "src",
        (F.col("action") == "add").cast("bigint").alias("adds"),
        (F.col("action") == "remove").cast("bigint").alias("removes"),
        F.lit(0).cast("bigint").alias("added"),
        F.lit(0).cast("bigint").alias("removed"),
    )
    return actions.unionByName(flips).groupBy("src").agg(
        F.sum("adds").alias("n_adds"),
        F.sum("removes").alias("n_removes"),
        F.sum("added").alias("n_links_added"),
        F.sum("removed").alias("n_links_removed"),
    )


LINK_CHURN_SQL = f"""WITH {MERGED_CTE},
acts AS (SELECT src, count(DISTINCT change_id) FILTER (WHERE action = 'add') AS n_adds,
                count(DISTINCT change_id) FILTER (WHERE action = 'remove') AS n_removes
         FROM c GROUP BY src),
flip AS (SELECT l.src,
                count(*) FILTER (WHERE l.action = 'add' AND e.src IS NULL) AS n_links_added,
                count(*) FILTER (WHERE l.action <> 'add' AND e.src IS NOT NULL) AS n_links_removed
         FROM last l LEFT JOIN e ON e.src = l.src AND e.dst = l.dst GROUP BY l.src)
SELECT acts.src, acts.n_adds, acts.n_removes, coalesce(flip.n_links_added, 0) AS n_links_added,
       coalesce(flip.n_links_removed, 0) AS n_links_removed
FROM acts LEFT JOIN flip USING (src)"""


def deduplicated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "dedup-changes")
    sc.run_dedup(stream_table(spark, data_dir, "link_changes"), root)
    return sc.dedup_view(spark, root)


STREAM_DEDUP_CHANGES_SQL = "SELECT DISTINCT * FROM link_changes"


def live_link_state(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "link-state")
    sc.run_link_state(stream_table(spark, data_dir, "link_changes"), root)
    return sc.present_link_state(spark, root)


STREAM_EDGE_STATE_SQL = """WITH c AS (SELECT DISTINCT * FROM link_changes),
last AS (SELECT src, dst, arg_max(action, (event_ts, change_id)) AS action,
                arg_max(change_id, (event_ts, change_id)) AS change_id, max(event_ts) AS event_ts
         FROM c GROUP BY src, dst)
SELECT src, dst, change_id, event_ts FROM last WHERE action = 'add'"""


def live_out_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "out-degree-live")
    sc.run_out_degree_live(links_of(spark, data_dir), stream_table(spark, data_dir, "link_changes"), root)
    return sc.out_degree_view(spark, root)


STREAM_OUT_DEGREE_LIVE_SQL = f"WITH {MERGED_CTE}\nSELECT src, count(*) AS out_degree FROM cur GROUP BY src"


def hourly_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "hourly-changes")
    sc.run_hourly_counts(stream_table(spark, data_dir, "link_changes"), root)
    return sc.hourly_view(spark, root)


STREAM_HOURLY_CHANGE_COUNTS_SQL = """SELECT time_bucket(INTERVAL 1 HOUR, event_ts::TIMESTAMP) AS window_start, action,
  count(DISTINCT change_id) AS n_changes
FROM link_changes GROUP BY 1, 2"""


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "late-changes")
    sc.run_late_routing(stream_table(spark, data_dir, "link_changes"), root)
    return sc.late_view(spark, root)


STREAM_LATE_CHANGES_SQL = """SELECT DISTINCT change_id, src, dst, event_ts::TIMESTAMP AS event_ts, ingest_ts::TIMESTAMP AS ingest_ts,
  (epoch_us(ingest_ts) - epoch_us(event_ts)) / 1e6 AS delay_seconds
FROM link_changes WHERE (epoch_us(ingest_ts) - epoch_us(event_ts)) > 3600000000"""


def daily_top_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "daily-top-targets")
    sc.run_daily_adds(stream_table(spark, data_dir, "link_changes"), root)
    return sc.daily_leaders_view(spark, root)


STREAM_TOP_TARGETS_DAILY_SQL = """WITH a AS (
  SELECT CAST(event_ts::TIMESTAMP AS DATE) AS day, dst, count(DISTINCT change_id) AS n_adds
  FROM link_changes WHERE action = 'add' GROUP BY 1, 2),
o AS (SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY n_adds DESC, dst) AS INTEGER) AS position, dst, n_adds FROM a)
SELECT day, position, dst, n_adds FROM o WHERE position <= 10"""


def validated_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "validated-changes")
    sc.run_validation(stream_table(spark, data_dir, "link_changes"), root)
    return sc.validation_view(spark, root)


STREAM_CHANGE_VALIDATION_SQL = r"""SELECT DISTINCT change_id, CASE
  WHEN NOT (starts_with(src, '<') AND ends_with(src, '>')) OR regexp_matches(src, '[ \t\n\r\x0B\f]')
    OR NOT (starts_with(dst, '<') AND ends_with(dst, '>')) OR regexp_matches(dst, '[ \t\n\r\x0B\f]') THEN 'bad_url'
  WHEN action IS NULL OR action NOT IN ('add', 'remove') THEN 'bad_action'
  WHEN ingest_ts < event_ts THEN 'clock'
  WHEN predicate IS NULL THEN 'no_predicate'
  ELSE 'ok' END AS status
FROM link_changes"""


def daily_pages_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "daily-pages")
    sc.run_daily_page_sketches(stream_table(spark, data_dir, "link_changes"), root)
    return sc.daily_pages_view(spark, root)


def streamed_best_rank_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "stream-best-rank")
    sr.run_best_per_run(stream_table(spark, data_dir, "rank_lines"), root)
    return sr.best_view(spark, root)


def streamed_dump_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    root = work_dir(spark, "streamed-dump")
    sd.run_streamed_ranking(stream_table(spark, data_dir, "triple_lines"), root)
    return sd.ranks_view(spark, root)


STREAM_BEST_RANK_PER_RUN_SQL = f"""WITH {PARSED_LINES_CTE},
ok AS (SELECT run, url, rank FROM p WHERE NOT blank AND rank IS NOT NULL AND NOT isnan(rank) AND rank <> '-inf'::DOUBLE),
b AS (SELECT run, arg_min(url, (-rank, url)) AS url, max(rank) AS rank FROM ok GROUP BY run)
SELECT runs.run, b.url, b.rank FROM (SELECT DISTINCT run FROM p) runs LEFT JOIN b USING (run)"""

STREAM_RANKS_SQL = ranked_sql(3)
