"""A key for every row of a document table, also for rows that share a doc_id or have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.session import materialize

# Numbers of rows without a doc_id of their own count up from here, below all sensible ids.
FIRST = -(1 << 63)


def keyed_rows(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as structs ``own``, each with a different ``key``.

    The key is the doc_id where no other row has it. The other rows are numbered in order
    of doc_id and a hash of their texts, and written, so that they keep their numbers
    whenever they are read.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("key"), F.struct("*").alias("own"))
    shared = rows.groupBy("key").count().where("count > 1 or key is null").select(F.col("key").alias("shared"))
    shared = materialize(shared, "shared-ids")
    same = F.col("key").eqNullSafe(F.col("shared"))
    numbered = rows.join(shared, same, "left_semi").orderBy("key", F.xxhash64("own.text"), F.monotonically_increasing_id())
    numbered = numbered.withColumn("key", F.monotonically_increasing_id() + F.lit(FIRST))
    return rows.join(shared, same, "left_anti").unionByName(materialize(numbered, "numbered-rows"))
