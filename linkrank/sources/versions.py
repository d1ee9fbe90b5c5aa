"""Tables that are kept in versions, so that a stop never leaves a half-written one in use.

Each version is written to a folder of its own and entered in the ledger ``<root>/finished``
only when it is complete. Readers follow the ledger; what a stopped job left behind is
neither read nor in the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import work_folder_name

LEDGER = "name string, version bigint, folder string"


def finished_versions(spark: SparkSession, root: str) -> DataFrame:
    """The ledger: one row per complete version."""
    # Save mode "ignore" writes the empty ledger only when there is none.
    spark.createDataFrame([], LEDGER).write.mode("ignore").parquet(f"{root}/finished")
    return spark.read.schema(LEDGER).parquet(f"{root}/finished")


def newest_version(spark: SparkSession, root: str, name: str) -> tuple[int, DataFrame] | None:
    """Number and rows of the newest complete version of table ``name``; None without one."""
    newest = F.max(F.struct("version", "folder")).alias("newest")
    found = finished_versions(spark, root).where(F.col("name") == name).agg(newest).first()["newest"]
    return None if found is None else (found["version"], spark.read.parquet(f"{root}/{found['folder']}"))


def add_version(df: DataFrame, root: str, name: str, version: int | None = None) -> tuple[int, DataFrame]:
    """Write ``df`` as a version of table ``name``, by default the next one, and enter it in the ledger."""
    spark = df.sparkSession
    if version is None:
        last = newest_version(spark, root, name)
        version = 0 if last is None else last[0] + 1
    folder = work_folder_name(f"{name}-{version}")
    df.write.parquet(f"{root}/{folder}")
    entry = spark.createDataFrame([(name, version, folder)], LEDGER)
    entry.coalesce(1).write.mode("append").parquet(f"{root}/finished")
    return version, spark.read.parquet(f"{root}/{folder}")
