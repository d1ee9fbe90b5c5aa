"""Readers for the input tables and for plain or bzip2 text dumps.

Input tables are Parquet files named ``<table>.parquet`` inside a data folder.
Batch readers return plain DataFrames so Catalyst prunes columns and pushes
filters into the scan; stream readers return streaming DataFrames over the
same files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# Schema of a text dump: one string per line, never inferred.
TEXT_LINE_SCHEMA = StructType([StructField("value", StringType(), True)])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of one input table."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of one input table (files appearing under its path).

    The path is given as a one-file glob so the file source accepts a table
    stored as a single Parquet file as well as a folder of files.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")


def read_text_dump(spark: SparkSession, path: str) -> DataFrame:
    """Lines of plain or bzip2 text files as ``value string``.

    The codec is chosen by file extension; bzip2 is splittable, so one large
    compressed dump is still read by many tasks.
    """
    return spark.read.schema(TEXT_LINE_SCHEMA).text(path)


def scan_run_outputs(spark: SparkSession, root: str) -> DataFrame:
    """``(run, path, value)`` for every line of every file one level inside each run folder.

    ``root`` is a batch folder holding run folders; loose files directly in
    ``root`` are not read. The run is the folder part of each file's path.
    """
    lines = spark.read.schema(TEXT_LINE_SCHEMA).text(f"{root.rstrip('/')}/*/*")
    path = F.col("_metadata.file_path")
    return lines.select(F.regexp_extract(path, r"^(.*)/[^/]+$", 1).alias("run"), path.alias("path"), "value")
