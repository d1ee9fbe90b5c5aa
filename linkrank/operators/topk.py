"""Top-k selections with a total order.

Global top-k plans as ``TakeOrderedAndProject`` (each task keeps its own k best
rows, then one merge of k rows per task). Per-group top-k uses ``row_number``
with a ``<= k`` filter, which Spark turns into a partial ``WindowGroupLimit``
before the shuffle, so a hot group sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.session import materialize


def top_k(df: DataFrame, order: list[Column], k: int | None, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order`` (all rows if ``k`` is None), numbered from 1."""
    if k is None:
        return number_all(df, order, position_col)
    # The window runs over at most k rows here, so one partition is fine.
    ranked = df.orderBy(*order).limit(k)
    return ranked.withColumn(position_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def number_all(df: DataFrame, order: list[Column], position_col: str = "position") -> DataFrame:
    """All rows of ``df`` numbered from 1 by ``order``, each stretch of the order in a task of its own.

    The stretches are written first, so that their sizes and their rows belong together.
    """
    stretches = materialize(df.repartitionByRange(*order).withColumn("_stretch", F.spark_partition_id()), "stretches")
    # One row per stretch.
    sizes = stretches.groupBy("_stretch").agg(F.count(F.lit(1)).alias("_size"))
    before = F.sum("_size").over(Window.orderBy("_stretch")) - F.col("_size")
    within = F.row_number().over(Window.partitionBy("_stretch").orderBy(*order))
    numbered = stretches.withColumn("_place", within).join(sizes.select("_stretch", before.alias("_before")), "_stretch")
    return numbered.withColumn(position_col, F.col("_before") + F.col("_place")).drop("_stretch", "_place", "_before")


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, position_col: str = "position"
) -> DataFrame:
    """The first ``k`` rows of every group by ``order``, numbered from 1 within the group."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(position_col, F.row_number().over(w).cast("int")).where(F.col(position_col) <= k)
