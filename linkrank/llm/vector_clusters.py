"""Clusters of embedding vectors around centroids, by exact whole-number k-means.

Vectors are sorted along a Hilbert curve and stored in blocks of neighbours, each with the
smallest and largest value of every component (its box) and the sum of its vectors. In
each round, bounds on the distances between a block's box and the centroids leave only the
centroids that can be nearest to a vector in it. If one is left, the block's stored sum is
added to it as a whole; otherwise all its vectors are compared with those left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkrank.session import materialize
from linkrank.sources.tables import read_table

SCALE = 1024
BLOCK = 128  # vectors
CURVE_BITS = 6  # per direction
# Whole numbers up to this size have exact squared distances in 64 bits, for up to 2,048 components.
LARGEST = 1 << 25


def usable(vector: Column, size: int) -> Column:
    """Whether ``vector`` has ``size`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """The position on a Hilbert curve of each row of ``places``, whose numbers have ``bits`` bits.

    After J. Skilling, Programming the Hilbert curve (2004), for all rows at once.
    """
    x = places.astype(np.int64).T.copy()
    for bit in 1 << np.arange(bits - 1, 0, -1):
        for i in range(len(x)):
            flip = (x[i] & bit) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & (bit - 1))
            x[0] ^= np.where(flip, bit - 1, swap)
            x[i] ^= swap
    x = np.bitwise_xor.accumulate(x)
    turn = np.zeros_like(x[0])
    for bit in 1 << np.arange(bits - 1, 0, -1):
        turn ^= np.where(x[-1] & bit, bit - 1, 0)
    x ^= turn
    key = np.zeros_like(turn)
    for bit in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | row >> bit & 1
    return key


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distance of each vector to each centroid."""
    if max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0)) < 1 << 20 and vectors.shape[1] <= 1024:
        x, c = vectors.astype(float), centroids.astype(float)  # every sum stays below 2^53
        return ((x * x).sum(1)[:, None] - 2 * (x @ c.T) + (c * c).sum(1)).astype(np.int64)
    return np.stack([((vectors - c) ** 2).sum(1) for c in centroids], 1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector between ``low`` and ``high``.

    The centroid nearest to the middle of the box is compared with each other one: how much
    nearer the other can be to any vector of the box is a sum over the components, each
    greatest at one end. It is out if it is farther from all of them.
    """
    low, high, centroids = (a.astype(float) for a in (low, high, centroids))
    best = centroids[((centroids - (low + high) / 2) ** 2).sum(1).argmin()]
    slope = 2 * (centroids - best)
    gain = np.where(slope > 0, slope * high, slope * low).sum(1) - (centroids**2).sum(1) + (best**2).sum()
    largest = max(np.abs(a).max() for a in (low, high, centroids))
    return np.flatnonzero(gain >= -1e-9 * (1 + np.abs(slope).sum(1) * largest))  # rounding errors are far smaller


def store_blocks(vectors: DataFrame, size: int, starts: np.ndarray) -> DataFrame:
    """Write ``vectors`` (vec_id, vector) as blocks: vec_ids, their whole numbers, box and sum.

    The curve runs through the vectors' cosines with up to eight starting centroids.
    Equal vectors are dealt to all partitions by their ids.
    """
    directions = starts[:8] / np.maximum(np.linalg.norm(starts[:8], axis=1, keepdims=True), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, size)
            whole = np.floor(x * SCALE)
            if len(whole) and np.abs(whole).max() > LARGEST:
                raise ValueError(f"vector components beyond {LARGEST // SCALE} have no exact distances")
            cosine = whole @ directions.T / np.maximum(np.linalg.norm(whole, axis=1, keepdims=True), 1)
            cells = np.clip((cosine + 1) * (1 << CURVE_BITS - 1), 0, (1 << CURVE_BITS) - 1)
            data = pa.array([row.tobytes() for row in whole.astype("<i4")], pa.binary())
            columns = [batch.column(0), data, pa.array(hilbert_keys(cells, CURVE_BITS))]
            yield pa.RecordBatch.from_arrays(columns, ["vec_id", "data", "place"])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(0, len(batch), BLOCK):
                block = batch.slice(i, BLOCK)
                x = np.frombuffer(b"".join(block.column(1).to_pylist()), "<i4").reshape(-1, size)
                parts = x, x.min(0), x.max(0), x.sum(0, dtype=np.int64)
                rows.append([block.column(0).to_pylist(), *(part.tobytes() for part in parts)])
            types = [pa.list_(pa.int64()), *[pa.binary()] * 4]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
            yield pa.RecordBatch.from_arrays(columns, ["vec_ids", "data", "low", "high", "total"])

    placed = vectors.mapInArrow(place, "vec_id long, data binary, place long")
    placed = placed.repartitionByRange("place", "vec_id").sortWithinPartitions("place", "vec_id")
    schema = "vec_ids array<long>, data binary, low binary, high binary, total binary"
    return materialize(placed.mapInArrow(pack, schema), "vector-blocks")


def next_centroids(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The rounded-down means of the vectors nearest to each centroid; empty ones stay."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k, size = centroids.shape
        counts, sums = np.zeros(k, np.int64), np.zeros((k, size), np.int64)
        for batch in batches:
            for data, low, high, total in zip(*(batch.column(i).to_pylist() for i in range(4)), strict=True):
                near = candidates(np.frombuffer(low, "<i4"), np.frombuffer(high, "<i4"), centroids)
                if len(near) == 1:
                    counts[near] += len(data) // (4 * size)
                    sums[near] += np.frombuffer(total, "<i8")
                    continue
                x = np.frombuffer(data, "<i4").reshape(-1, size).astype(np.int64)
                own = near[squared_distances(x, centroids[near]).argmin(1)]
                counts += np.bincount(own, minlength=k)
                sums += np.stack([x[own == i].sum(0) for i in range(k)])
        columns = [np.arange(k, dtype=np.int32), counts]
        arrays = [*map(pa.array, columns), pa.array(list(sums), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(arrays, ["cluster", "n", "sums"])

    parts = blocks.select("data", "low", "high", "total").mapInArrow(run, "cluster int, n long, sums array<long>")
    exact = [F.sum(F.get("sums", F.lit(i)).cast("decimal(38,0)")).alias(f"c{i}") for i in range(centroids.shape[1])]
    moved = centroids.copy()
    for cluster, n, *sums in parts.groupBy("cluster").agg(F.sum("n"), *exact).collect():  # a row per centroid
        if n:
            moved[cluster] = [int(s) // n for s in sums]
    return moved


def assign(blocks: DataFrame, centroids: np.ndarray) -> DataFrame:
    """(vec_id, cluster, distance): each vector's nearest centroid and squared distance."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, data, low, high in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2, 3)), strict=True):
                near = candidates(np.frombuffer(low, "<i4"), np.frombuffer(high, "<i4"), centroids)
                x = np.frombuffer(data, "<i4").reshape(-1, centroids.shape[1]).astype(np.int64)
                distances = squared_distances(x, centroids[near])
                columns = [ids.values, pa.array(near[distances.argmin(1)].astype(np.int32)), pa.array(distances.min(1))]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "cluster", "distance"])

    return blocks.select("vec_ids", "data", "low", "high").mapInArrow(run, "vec_id long, cluster int, distance long")


def cluster_vectors(vectors: DataFrame, size: int = 64, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """Cluster the rows of ``vectors`` (vec_id, embedding) around ``k`` centroids.

    Components become whole numbers, floor(1024 * x). The first centroids are the vectors
    with the smallest SHA-256 of ``seed:vec_id``. Each of the ``rounds`` gives every vector to
    its nearest centroid (of equally near ones the first) and moves each centroid to the
    rounded-down mean of its vectors.

    Returns vec_id, cluster, distance, cluster_inertia, inertia and centroid_sha256 (of the
    centroid's components, joined by commas). Vectors of another size, null ones and those
    with a missing, NaN or infinite component are left out. Rows without an id are
    clustered, but start no centroid before others; rows that repeat one are clustered one
    by one. With fewer than ``k`` vectors there are fewer centroids; without any, the result is
    empty. Components beyond 32,768 raise an error, as their distances could overflow.
    """
    spark = vectors.sparkSession
    doubles = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    ready = doubles.where(usable(F.col("vector"), size))
    hashed = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = ready.orderBy(hashed.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = np.floor(np.array([row["vector"] for row in first], float).reshape(-1, size) * SCALE).astype(np.int64)
    columns = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], columns)
    blocks = store_blocks(ready, size, centroids)
    for _ in range(rounds):
        moved = next_centroids(blocks, centroids)
        if (moved == centroids).all():
            break  # further rounds would change nothing
        centroids = moved
    assigned = materialize(assign(blocks, centroids), "vector-clusters")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    whole = sum(row["cluster_inertia"] for row in inertia)
    texts = [",".join(map(str, c)) for c in centroids.tolist()]
    report = [(row["cluster"], row["cluster_inertia"], whole, texts[row["cluster"]]) for row in inertia]
    clusters = spark.createDataFrame(report, "cluster int, cluster_inertia long, inertia long, centroid string")
    clusters = clusters.withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
    # A row per centroid.
    return assigned.join(F.broadcast(clusters), "cluster").select(*[c.split()[0] for c in columns.split(", ")])


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster all embeddings."""
    return cluster_vectors(read_table(spark, data_dir, "embeddings"))
