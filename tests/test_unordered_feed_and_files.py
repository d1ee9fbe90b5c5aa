"""Change feeds whose files arrive out of order, and reports over real text files."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from linkrank.operators import rankfiles
from linkrank.sources.sinks import write_ranks
from linkrank.sources.tables import scan_run_outputs
from linkrank.streaming import changes as feed


def newest_first(spark, small_dir, folder):
    """The feed in three files, the newest changes in the oldest file; one is read per batch."""
    table = spark.read.parquet(os.path.join(small_dir, "link_changes.parquet"))
    a, b = table.approxQuantile("change_id", [0.33, 0.67], 0.01)
    for i, part in enumerate((F.col("change_id") > b, F.col("change_id").between(a + 1, b), F.col("change_id") <= a)):
        rows = table.where(part)
        rows.unionByName(rows.limit(5)).coalesce(1).write.mode("append").parquet(f"{folder}/feed")
        for name in os.listdir(f"{folder}/feed"):
            if name.endswith(".parquet") and os.path.getmtime(path := f"{folder}/feed/{name}") > 2_000_000:
                os.utime(path, (1_000_000 + i, 1_000_000 + i))
    return table, spark.readStream.schema(table.schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/feed")


def test_no_change_is_lost_when_newest_files_come_first(spark, small_dir, scratch_dir):
    table, stream = newest_first(spark, small_dir, scratch_dir)
    root = f"{scratch_dir}/job"
    feed.run_validation(stream, root)
    want = {r.change_id for r in table.select("change_id").distinct().collect()}
    stored = [r.change_id for r in feed.dedup_view(spark, root).collect()]
    assert len(stored) == len(want) and set(stored) == want
    status = feed.validation_view(spark, root).collect()
    assert len(status) == len(want)
    # Only changes that pass reach the link state.
    good = {r.change_id for r in status if r.status == "ok"}
    state = [r.change_id for r in feed.present_link_state(spark, root).collect()]
    assert state and set(state) <= good < want


def test_best_url_of_each_written_run(spark, scratch_dir):
    for run, fmt, best in (("8-df-2", "compact", "<b>"), ("8-rdd-2", "tuple", "<c>")):
        ranks = spark.createDataFrame([("<a>", 0.5), (best, 2.5), ("<d>", 1.0)], "url string, rank double")
        write_ranks(ranks, f"{scratch_dir}/out/{run}", fmt=fmt)
    lines = scan_run_outputs(spark, f"{scratch_dir}/out")
    runs = [r.run for r in lines.select("run").distinct().collect()]
    empty = runs[0].rsplit("/", 1)[0] + "/4-df-2"
    names = spark.createDataFrame([(run,) for run in [*runs, empty]], "run string")
    best = {r.run.rsplit("/", 1)[1]: (r.url, r["rank"]) for r in rankfiles.best_per_run(lines, names).collect()}
    bare = {run: (url and url.strip("<>"), rank) for run, (url, rank) in best.items()}
    assert bare == {"8-df-2": ("b", 2.5), "8-rdd-2": ("c", 2.5), "4-df-2": (None, None)}
    assert rankfiles.parse_rank_pairs(lines).count() == 6
