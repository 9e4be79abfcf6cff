"""Near-duplicate embeddings by int8 tile products with rigorous error bounds.

Vectors with the same label are dealt into blocks, and each pair of blocks is one tile. A tile
multiplies int8 versions of its vectors. The rounding error of each vector bounds the error of
each product, so only pairs that may reach the threshold are computed again in double precision.
Equal vectors collapse into one beforehand. A tile returns a count and one link per vector, not
its pairs, so a large group of copies stays small.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.llm.common import connected_components, map_batches, store

MIN_COSINE = 0.98
#: Vectors in a block; a tile holds two blocks.
BLOCK_ROWS = 2048
#: Pairs that are computed again at a time.
_PAIRS = 50_000


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each vector's bytes and a digest of them and the label; null if it can't be compared."""
    for batch in batches:
        vectors, digests = [], []
        for vector, label in zip(batch.column(1), batch.column(2)):
            values = np.array(vector.as_py() or [0], float) if vector.is_valid and label.is_valid else np.zeros(1)
            good = bool(np.isfinite(values).all() and values.any())
            vectors.append((values + 0.0).tobytes() if good else None)
            digests.append(blake2b(vectors[-1] + label.as_py().encode(), digest_size=16, salt=len(vectors[-1]).to_bytes(8)).digest() if good else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(2), pa.array(vectors, pa.binary()), pa.array(digests, pa.binary())], ["id", "label", "vector", "digest"]
        )


def quantise(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 steps, step size and norm of the rounding error of each row of unit vectors."""
    step = np.abs(unit).max(axis=1, keepdims=True) / 127
    steps = np.rint(unit / step)
    return steps.astype(np.int8), step[:, 0], np.linalg.norm(unit - steps * step, axis=1)


def similar_pairs(x: np.ndarray, y: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs of rows of x and y with a cosine of at least `least`."""
    units = [v / np.linalg.norm(v / np.abs(v).max(axis=1, keepdims=True), axis=1, keepdims=True) / np.abs(v).max(axis=1, keepdims=True) for v in (x, y)]
    (qx, sx, ex), (qy, sy, ey) = map(quantise, units)
    exact = np.float32 if x.shape[1] * 127**2 < 2**24 else np.float64  # sums of int8 products without rounding
    near = (qx.astype(exact) @ qy.astype(exact).T) * sx[:, None] * sy
    a, b = np.nonzero(near + ex[:, None] * (1 + ey) + ey >= least - 1e-6)
    for i in range(0, len(a), _PAIRS):
        p, q = a[i : i + _PAIRS], b[i : i + _PAIRS]
        good = np.einsum("ij,ij->i", units[0][p], units[1][q]) >= least
        yield p[good], q[good]


def _tile(least: float):
    def links(table: pa.Table) -> pa.Table:
        table = table.sort_by([("rep", "ascending"), ("digest", "ascending")])
        ids, blocks, sizes = (table.column(name).to_numpy() for name in ("rep", "block", "size"))
        vectors = np.frombuffer(b"".join(table.column("vector").to_pylist())).reshape(len(ids), -1)
        rows = [np.flatnonzero(blocks == block) for block in np.unique(blocks)]
        tile_of_one = table.column("i")[0] == table.column("j")[0]
        count, root, pairs = np.zeros(len(ids), np.int64), np.arange(len(ids)), []
        if tile_of_one or len(rows) == 2:
            left, right = rows[0], rows[-1]
            for p, q in similar_pairs(vectors[left], vectors[right], least):
                a, b = left[p], right[q]
                a, b = a[a != b], b[a != b]
                count += np.bincount(a, sizes[b], len(ids)).astype(np.int64)
                if not tile_of_one:
                    count += np.bincount(b, sizes[a], len(ids)).astype(np.int64)
                pairs.append((a.astype(np.int32), b.astype(np.int32)))
        changed = bool(pairs)
        while changed:
            before = root.copy()
            for a, b in pairs:
                np.minimum.at(root, a, root[b])
                np.minimum.at(root, b, root[a])
            changed = bool((before != root).any())
        found = np.flatnonzero(count)
        nodes = pa.StructArray.from_arrays([pa.array(ids), table.column("digest").combine_chunks()], ["rep", "digest"])
        return pa.table({"a": nodes.take(pa.array(found)), "b": nodes.take(pa.array(root[found])), "n": count[found]})

    return links


def near_duplicate_vectors(table: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label",
                           min_cosine: float = MIN_COSINE) -> DataFrame:
    """One row per vector with its number of links and its group.

    Vectors are linked if their labels are equal and their cosine is at least min_cosine. Those
    of another dimension, without a label, null, empty, zero, or with null or non-finite
    components have no link. Returns the id, n_links, component_id (smallest id reachable over
    links) and kept (the id is its component_id). Rows that repeat an id count as one vector
    each. A null id is kept, without a component.
    """
    rows = table.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).cast("string").alias("label"))
    rows = store(map_batches(rows, _usable, "id long, label string, vector binary, digest binary"), "vectors")
    known = rows.where("digest is not null and id is not null")
    # Equal vectors of a label are one node, named by its smallest id and the digest: an id may repeat with another vector.
    classes = store(known.groupBy("digest").agg(F.min("id").alias("rep"), F.count("*").alias("size")), "equal-vectors")
    vectors = known.join(classes, "digest").where("id = rep").dropDuplicates(["digest"]).withColumn("width", F.length("vector"))
    blocks = vectors.groupBy("label", "width").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = vectors.join(blocks, ["label", "width"]).withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.select("label", "width", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "rep", "digest", "block", "size", "vector")
    node = "struct<rep: long, digest: binary>"
    links = store(dealt.groupBy("label", "width", "i", "j").applyInArrow(_tile(min_cosine), f"a {node}, b {node}, n long"), "vector-links")

    components = store(connected_components(links), "vector-components").select("node.digest", F.col("component.rep").alias("group"))
    counts = links.groupBy("a.digest").agg(F.sum("n").alias("n"))
    found = classes.join(counts, "digest", "left").join(components, "digest", "left")
    found = found.select("digest", (F.col("size") - 1 + F.coalesce("n", F.lit(0))).alias("n"), F.coalesce("group", "rep").alias("group"))
    found = rows.select("id", "digest").join(store(found, "vector-groups"), "digest", "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("group", "id"))
    return found.select(
        F.col("id").alias(id_column),
        F.when(F.col("id").isNull(), 0).otherwise(F.coalesce("n", F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def run_embedding_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
