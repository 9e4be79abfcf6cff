"""K-means over whole-number vectors with exact results, sped up by zone maps.

Vectors are ordered along a Hilbert curve, which keeps neighbours together, and stored in blocks
with the least and greatest value of each component. Such a box bounds the distances from every
vector inside to a centroid, so a block is compared only with the centroids that may be nearest
to one of its vectors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import map_batches, store

#: Vectors in a block.
BLOCK = 64
#: Bits of each component that place a vector on the curve.
CURVE_BITS = 2
#: Greater components than this would let a squared distance leave 64 bits.
GREATEST = 2**27


def hilbert_keys(points: np.ndarray) -> np.ndarray:
    """The place on a Hilbert curve of each row of CURVE_BITS-bit numbers, as bytes in order."""
    x = points.T.astype(np.uint8)
    for bit in range(CURVE_BITS - 1, 0, -1):
        low = np.uint8((1 << bit) - 1)
        for row in x:
            turned = (row >> bit & 1).astype(bool)
            swap = np.where(turned, 0, (x[0] ^ row) & low).astype(np.uint8)
            x[0] ^= np.where(turned, low, swap).astype(np.uint8)
            row ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip = np.zeros(x.shape[1], np.uint8)
    for bit in range(CURVE_BITS - 1, 0, -1):
        flip ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint8)
    x ^= flip
    bits = np.concatenate([x >> bit & 1 for bit in range(CURVE_BITS - 1, -1, -1)])
    return np.packbits(bits, axis=0).T.copy()


def _place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each vector's place on the curve; components are cut at the quarters of a bell curve's spread."""
    for batch in batches:
        points = _matrix(batch.column(1))
        scale = np.maximum(np.abs(points).mean(axis=1, keepdims=True), 1)
        coarse = np.clip(np.floor(points / scale) + 2 ** (CURVE_BITS - 1), 0, 2**CURVE_BITS - 1)
        keys = hilbert_keys(coarse) if len(points) else np.zeros((0, 1), np.uint8)
        place = pa.array([key.tobytes() for key in keys], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), place], ["id", "vector", "place"])


def _matrix(column: pa.ListArray) -> np.ndarray:
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else np.zeros((0, 1), np.int64)


def _block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each block of neighbours: its box, and its ids and vectors."""
    for whole in batches:
        for first in range(0, whole.num_rows, BLOCK):
            batch = whole.slice(first, BLOCK)
            points = _matrix(batch.column(1))
            yield pa.RecordBatch.from_arrays(
                [pa.array([points.min(axis=0)]), pa.array([points.max(axis=0)]), pa.array([batch.column(0).to_pylist()], pa.list_(batch.schema.field(0).type)), pa.array([points.ravel()])],
                ["least", "greatest", "ids", "points"],
            )


def candidates(least: np.ndarray, greatest: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of the centroids that may be nearest to a vector within the box.

    Each is compared with the centroid nearest to the box's middle. The difference of the two
    squared distances is greatest in a corner of the box; below zero there, the other one never wins.
    """
    likely = centroids[((2 * centroids - least - greatest) ** 2).sum(axis=1).argmin()]
    away = centroids - likely
    corner = np.where(away > 0, greatest, least)
    return np.flatnonzero((likely**2).sum() - (centroids**2).sum(axis=1) + 2 * (corner * away).sum(axis=1) >= 0)


def _nearest(least: np.ndarray, greatest: np.ndarray, points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector of a block and its squared distance; of several the first."""
    may = candidates(least, greatest, centroids)
    distances = np.stack([((points - centroids[i]) ** 2).sum(axis=1) for i in may])
    best = distances.argmin(axis=0)
    return may[best], distances[best, np.arange(len(points))]


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]]:
    for least, greatest, ids, points in zip(*batch.columns):
        least = least.values.to_numpy()
        yield least, greatest.values.to_numpy(), ids.values, points.values.to_numpy().reshape(-1, len(least))


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, seed: int = 1, id_column: str = "vec_id", vector_column: str = "vector") -> DataFrame:
    """Assign every vector of whole numbers to one of `clusters` centroids.

    The centroids start as the vectors whose ids have the smallest hashes. In each round every
    vector goes to its nearest centroid (the first of equals), then each centroid with vectors
    becomes their mean, rounded down. Vectors must not be null and have equal lengths, and no
    component may exceed GREATEST, which is an error. Rows with equal ids are different vectors.
    Returns (id, cluster, distance, centroid), distance being squared, centroid the final one.
    With fewer vectors than clusters there are as many centroids as vectors.
    """
    spark = vectors.sparkSession
    chosen = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<bigint>").alias("vector"))
    hashed = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    start = chosen.orderBy(hashed, "vector").limit(clusters).collect()
    kind = vectors.schema[id_column].dataType.simpleString()
    if not start:
        return spark.createDataFrame([], f"{id_column} {kind}, cluster int, distance bigint, centroid array<bigint>")
    centroids = np.array([row["vector"] for row in start], np.int64)

    placed = map_batches(chosen, _place, f"id {kind}, vector array<bigint>, place binary")
    # The id and a hash part equal vectors, so that no task gets all copies of one.
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    blocks = store(map_batches(ordered, _block, f"least array<bigint>, greatest array<bigint>, ids array<{kind}>, points array<bigint>"), "vector-blocks")

    for _ in range(rounds):
        now = centroids

        def add_up(batches: Iterator[pa.RecordBatch], now: np.ndarray = now) -> Iterator[pa.RecordBatch]:
            sums, sizes = np.zeros_like(now), np.zeros(len(now), np.int64)
            for batch in batches:
                for least, greatest, _, points in _blocks(batch):
                    nearest, _ = _nearest(least, greatest, points, now)
                    np.add.at(sums, nearest, points)
                    sizes += np.bincount(nearest, minlength=len(now))
            place = np.arange(now.size)
            columns = place // now.shape[1], place % now.shape[1], sums.ravel(), np.repeat(sizes, now.shape[1])
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["cluster", "part", "total", "size"])

        added = map_batches(blocks, add_up, "cluster bigint, part bigint, total bigint, size bigint")
        exact = [F.sum(F.col(name).cast("decimal(20,0)")).alias(name) for name in ("total", "size")]
        centroids = now.copy()
        for row in added.groupBy("cluster", "part").agg(*exact).where("size > 0").collect():
            centroids[row["cluster"], row["part"]] = int(row["total"]) // int(row["size"])

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for least, greatest, ids, points in _blocks(batch):
                nearest, distance = _nearest(least, greatest, points, centroids)
                yield pa.RecordBatch.from_arrays([ids, pa.array(nearest, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = map_batches(blocks, assign, f"id {kind}, cluster int, distance bigint")
    final = spark.createDataFrame([(i, row) for i, row in enumerate(centroids.tolist())], "cluster int, centroid array<bigint>")
    return assigned.join(F.broadcast(final), "cluster").select(F.col("id").alias(id_column), "cluster", "distance", "centroid")


def whole_vectors(embeddings: DataFrame, scale: int = 64, length: int = 64, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """(id, vector) with each component times `scale`, rounded down, for vectors of the given length.

    Vectors that are null, of another length or hold a null, NaN or infinite component are left out.
    """
    vector = F.col(vector_column).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    kept = embeddings.where((F.size(vector) == length) & fine)
    whole = F.transform(vector, lambda x: F.when(F.abs(x) * scale <= GREATEST, F.floor(x * scale)).otherwise(F.raise_error(F.lit("a component is too large"))).cast("long"))
    return kept.select(id_column, whole.alias("vector"))


def run_centroid_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The cluster of every embedding, with the spread of its cluster and of all."""
    found = store(cluster_vectors(whole_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))), "vector-clusters")
    spread = found.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    total = spread.agg(F.sum("cluster_inertia").alias("inertia"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256).alias("centroid_sha256")
    return found.join(F.broadcast(spread), "cluster").crossJoin(F.broadcast(total)).select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest)
