"""Session-level helpers: the shared work folder and tables written to it.

Jobs that must write intermediate tables (checkpoints, quarantine tables,
stream checkpoints, output folders) put them under the folder the cluster names
in ``spark.checkpoint.dir``. That folder is shared storage on a cluster, so the
tables survive the loss of any executor. The setting is read from the session;
only a local-mode session without it gets a fresh local folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set up on first use.

    A cluster must name shared storage in ``spark.checkpoint.dir``; in local mode
    an unset value falls back to a new folder under the system temp directory.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; name a shared folder for checkpoints"
            )
        configured = tempfile.mkdtemp(prefix="linkrank-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_folder_name(name: str) -> str:
    """``name`` with a suffix that no other folder has."""
    return f"{name}-{uuid.uuid4().hex[:12]}"


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/{work_folder_name(name)}"


def materialize(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in shared storage and read it back.

    This cuts the lineage (a lost executor never forces earlier rounds to be
    recomputed) and gives the next stage exact file statistics for planning.
    """
    spark = df.sparkSession
    target = path or work_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def materialize_observed(
    df: DataFrame, path: str, *metrics, columns: list[str] | None = None
) -> tuple[DataFrame, dict]:
    """Like ``materialize``, also returning aggregate ``metrics`` of the rows.

    The metrics are an ``Observation`` of the write itself, so they cost no
    extra pass over the data. ``columns`` narrows what is written after the
    metrics are taken.
    """
    spark = df.sparkSession
    seen = Observation("written")
    observed = df.observe(seen, *metrics)
    if columns is not None:
        observed = observed.select(*columns)
    observed.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path), seen.get


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Within this context, the shuffle files of each query are deleted as soon as it ends.

    For long series of jobs that move much and write what they need later as tables.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)
