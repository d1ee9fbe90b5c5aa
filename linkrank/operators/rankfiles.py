"""Reading back rank text files: parsing, per-run bests, health checks, merges."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.functions.ranktext import (
    PAIR_STRICT,
    batch_folder,
    can_win,
    file_name,
    is_finite,
    parse_number,
    with_rank_fields,
    run_folder,
    strip_brackets,
    unquote,
)
from linkrank.functions.tokens import strip_ascii
from linkrank.operators.topk import top_k_per_group


def run_of(files: DataFrame) -> Column:
    """The run of each row: its ``run`` column if there is one, else the run folder of ``path``."""
    return F.col("run") if "run" in files.columns else run_folder("path")


def line_keys(lines: DataFrame) -> list[str]:
    """``line_id`` where the lines have one; lines read from text files don't."""
    return [c for c in ("line_id",) if c in lines.columns]


def run_lines(rank_lines: DataFrame) -> DataFrame:
    """``(run, line_id, value)`` for lines of files inside run folders (loose files skipped)."""
    return rank_lines.select(run_of(rank_lines).alias("run"), *line_keys(rank_lines), "value").where(F.col("run").isNotNull())


def parsed_run_lines(rank_lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``(run, *keep, blank, kind, url, rank)`` for every line inside a run folder."""
    in_runs = rank_lines.select(run_of(rank_lines).alias("run"), *keep, "value").where(F.col("run").isNotNull())
    return with_rank_fields(in_runs).drop("value")


def parse_rank_tsv(rank_lines: DataFrame) -> DataFrame:
    """``(line_id, url, rank)`` for lines with exactly two tab-separated fields."""
    fields = F.split(strip_ascii("value"), "\t", -1)
    return rank_lines.select(*line_keys(rank_lines), fields.alias("f")).where(F.size("f") == 2).select(
        *line_keys(rank_lines),
        strip_brackets(F.get(F.col("f"), 0)).alias("url"),
        parse_number(F.get(F.col("f"), 1)).alias("rank"),
    )


def parse_rank_pairs(rank_lines: DataFrame) -> DataFrame:
    """``(line_id, url, rank)`` for compact and tuple lines ``(X,R)``."""
    trimmed = rank_lines.select(*line_keys(rank_lines), strip_ascii("value").alias("v"))
    v = F.col("v")
    candidates = trimmed.where((F.size(F.split(v, "\t", -1)) != 2) & v.rlike(PAIR_STRICT)).select(
        *line_keys(rank_lines),
        strip_ascii(F.regexp_extract(v, PAIR_STRICT, 1)).alias("x"),
        F.regexp_extract(v, PAIR_STRICT, 2).alias("r"),
    )
    return candidates.select(
        *line_keys(rank_lines), strip_brackets(unquote(F.col("x"))).alias("url"), parse_number(F.col("r")).alias("rank")
    )


def _resource_pattern(prefix: str) -> str:
    """Java regex for a tuple line under ``prefix``; groups: local name, rank text."""
    return r"^\('<" + re.escape(prefix) + r"(.*?)>', (.*?)\)"


def resource_ranks(rank_lines: DataFrame, prefix: str) -> DataFrame:
    """``(line_id, link, rank)``: local names under ``prefix`` from tuple lines."""
    pattern = _resource_pattern(prefix)
    v = strip_ascii("value")
    return rank_lines.where(v.rlike(pattern)).select(
        *line_keys(rank_lines),
        F.regexp_extract(v, pattern, 1).alias("link"),
        parse_number(F.regexp_extract(v, pattern, 2)).alias("rank"),
    )


def all_runs(rank_lines: DataFrame, rank_files: DataFrame | None) -> DataFrame:
    """Distinct run folders named by line paths and, when given, by the file listing."""
    runs = rank_lines.select(run_of(rank_lines).alias("run"))
    if rank_files is not None:
        runs = runs.unionByName(rank_files.select(run_of(rank_files).alias("run")))
    return runs.where(F.col("run").isNotNull()).distinct()


def best_per_run(rank_lines: DataFrame, rank_files: DataFrame | None = None) -> DataFrame:
    """``(run, url, rank)``: each run's best rank, ties to the smallest url.

    Runs without a rank that can win give NULL url and rank. ``rank_files`` names
    runs by ``path`` or ``run``, so that runs without any line are reported too. One shuffle with
    map-side partial minima: a run holding a third of all lines costs one
    partial row per map task.
    """
    parsed = parsed_run_lines(rank_lines)
    candidates = parsed.select(
        "run",
        F.when(~F.col("blank") & can_win(F.col("rank")), F.struct((-F.col("rank")).alias("neg"), "url")).alias("best"),
    )
    if rank_files is not None:
        listed = rank_files.select(run_of(rank_files).alias("run")).where(F.col("run").isNotNull())
        candidates = candidates.unionByName(listed.select("run", F.lit(None).cast(candidates.schema["best"].dataType).alias("best")))
    best = candidates.groupBy("run").agg(F.min("best").alias("b"))
    return best.select("run", F.col("b.url").alias("url"), (-F.col("b.neg")).alias("rank"))


def run_health(rank_lines: DataFrame, rank_files: DataFrame) -> DataFrame:
    """Per run folder: files, bytes, lines, blank, valid and invalid lines, format."""
    parsed = parsed_run_lines(rank_lines)
    line_side = parsed.select(
        "run",
        F.lit(0).cast("bigint").alias("f"),
        F.lit(0).cast("bigint").alias("b"),
        F.lit(1).cast("bigint").alias("l"),
        F.col("blank").cast("bigint").alias("bl"),
        (~F.col("blank") & is_finite(F.col("rank"))).cast("bigint").alias("ok"),
        (~F.col("blank") & ~is_finite(F.col("rank"))).cast("bigint").alias("bad"),
        F.when(~F.col("blank"), F.col("kind")).alias("kind"),
    )
    listed = rank_files.select(run_of(rank_files).alias("run"), file_name("path").alias("name"), "n_bytes").where(
        F.col("run").isNotNull()
    )
    counted = ~F.col("name").startswith("_")
    file_side = listed.select(
        "run",
        counted.cast("bigint").alias("f"),
        F.when(counted, F.col("n_bytes")).otherwise(0).cast("bigint").alias("b"),
        *[F.lit(0).cast("bigint").alias(c) for c in ("l", "bl", "ok", "bad")],
        F.lit(None).cast("string").alias("kind"),
    )
    agg = line_side.unionByName(file_side).groupBy("run").agg(
        F.sum("f").alias("n_files"),
        F.sum("b").alias("n_bytes"),
        F.sum("l").alias("n_lines"),
        F.sum("bl").alias("n_blank"),
        F.sum("ok").alias("n_valid"),
        F.sum("bad").alias("n_invalid"),
        F.min("kind").alias("k_min"),
        F.max("kind").alias("k_max"),
    )
    fmt = F.when(F.col("k_min").isNull(), None).when(F.col("k_min") == F.col("k_max"), F.col("k_min")).otherwise("mixed")
    return agg.select("run", "n_files", "n_bytes", "n_lines", "n_blank", "n_valid", "n_invalid", fmt.alias("format"))


def finite_run_ranks(rank_lines: DataFrame) -> DataFrame:
    """``(run, url, rank)``: one row per run and url with its largest finite rank."""
    parsed = parsed_run_lines(rank_lines)
    return (
        parsed.where(~F.col("blank") & is_finite(F.col("rank")))
        .groupBy("run", "url")
        .agg(F.max("rank").alias("rank"))
    )


def compare_runs(rank_lines: DataFrame) -> DataFrame:
    """Per batch and url seen in two or more runs: run count and rank spread."""
    per_run = (
        parsed_run_lines(rank_lines)
        .where(~F.col("blank") & is_finite(F.col("rank")))
        .groupBy(batch_folder("run").alias("batch"), "url", "run")
        .agg(F.min("rank").alias("lo"), F.max("rank").alias("hi"))
    )
    return (
        per_run.groupBy("batch", "url")
        .agg(F.count(F.lit(1)).alias("n_runs"), F.min("lo").alias("min_rank"), F.max("hi").alias("max_rank"))
        .where(F.col("n_runs") >= 2)
    )


def top_per_run(rank_lines: DataFrame, k: int = 10) -> DataFrame:
    """``(run, position, url, rank)``: the ``k`` best urls of every run."""
    ranked = top_k_per_group(finite_run_ranks(rank_lines), ["run"], [F.desc("rank"), F.asc("url")], k)
    return ranked.select("run", "position", "url", "rank")


def latest_run_ranks(rank_lines: DataFrame, rank_files: DataFrame) -> DataFrame:
    """Per ``(run, url)`` the version key and rank of the newest line.

    Newest means the latest ``written_at`` of the line's file, then the greatest
    path, then the greatest line number. Lines whose rank is NULL are ignored.
    Returns ``(run, url, v)`` with ``v = struct(written_at, path, line_no, rank)``.
    """
    parsed = parsed_run_lines(rank_lines, keep=("path", "line_no")).where(
        ~F.col("blank") & F.col("rank").isNotNull()
    )
    files = rank_files.select("path", "written_at")
    with_time = parsed.join(files, "path", "left")
    return with_time.select(
        "run", "url", F.struct("written_at", "path", "line_no", "rank").alias("v")
    )


def merge_versions(*versions: DataFrame) -> DataFrame:
    """Keep the newest version per ``(run, url)`` across version tables."""
    union = versions[0]
    for other in versions[1:]:
        union = union.unionByName(other)
    return union.groupBy("run", "url").agg(F.max("v").alias("v"))


def reread_versions(rereads: DataFrame) -> DataFrame:
    """Version rows like those of ``latest_run_ranks`` from lines that know when their file was written."""
    parsed = parsed_run_lines(rereads, keep=("path", "line_no", "written_at"))
    known = parsed.where(~F.col("blank") & F.col("rank").isNotNull())
    return known.select("run", "url", F.struct("written_at", "path", "line_no", "rank").alias("v"))


def merge_reread(history: DataFrame, reread: DataFrame) -> DataFrame:
    """``(run, url, v, before)``: the history after the ``reread`` versions are merged, beside the one before.

    Per run and url the newest version read anew takes the stored one's place, unless the
    stored one's file was written later. What was not read again stays.
    """
    nothing = F.lit(None).cast(history.schema["v"].dataType)
    sides = history.select("run", "url", F.col("v").alias("old"), nothing.alias("new")).unionByName(
        reread.select("run", "url", nothing.alias("old"), F.col("v").alias("new"))
    )
    merged = sides.groupBy("run", "url").agg(F.max("old").alias("before"), F.max("new").alias("new"))
    later = F.coalesce(F.col("before.written_at") > F.col("new.written_at"), F.lit(False))
    stays = F.col("new").isNull() | later
    return merged.select("run", "url", F.when(stays, F.col("before")).otherwise(F.col("new")).alias("v"), "before")


def changed_ranks(merged: DataFrame) -> DataFrame:
    """``(run, url, rank_before, rank_after)`` of the rows that ``merge_reread`` inserted or gave another rank."""
    before, after = F.col("before.rank"), F.col("v.rank")
    changed = merged.where(F.col("before").isNull() | ~before.eqNullSafe(after))
    return changed.select("run", "url", before.alias("rank_before"), after.alias("rank_after"))
