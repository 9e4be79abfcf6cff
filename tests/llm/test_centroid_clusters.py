"""Exact k-means against a plain version on small made-up vectors."""

import hashlib
import math

import numpy as np

from crease.llm.centroid_clusters import BLOCK, candidates, cluster_vectors, hilbert_keys, whole_vectors


def _expected(rows, clusters, rounds):
    points = np.array([vector for _, vector in rows], np.int64)
    order = sorted(range(len(rows)), key=lambda i: (hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest(), rows[i][1]))
    centroids = points[order[:clusters]].copy()
    for last in range(rounds + 1):
        distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        nearest = distances.argmin(axis=1)
        if last == rounds:
            break
        for i in set(nearest.tolist()):
            centroids[i] = points[nearest == i].sum(axis=0) // (nearest == i).sum()
    return sorted((rows[i][0], int(c), int(distances[i, c]), centroids[c].tolist()) for i, c in enumerate(nearest))


def _check(spark, rows, clusters=5, rounds=3):
    vectors = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id bigint, vector array<bigint>, cluster string")
    found = cluster_vectors(vectors, clusters, rounds)
    assert sorted(tuple(row) for row in found.collect()) == _expected(rows, clusters, rounds)


def test_equals_a_plain_version(spark):
    draw = np.random.default_rng(5)
    rows = [(i, row) for i, row in enumerate(draw.integers(-40, 40, (700, 6)).tolist())]
    # a vector that makes up a third of all, repeated rows and many ties
    rows += [(1000 + i, [1, 2, 3, 4, 5, 6]) for i in range(400)] + rows[:5] + [(2000 + i, [i % 2] * 6) for i in range(50)]
    _check(spark, rows)
    _check(spark, rows[:3])
    assert cluster_vectors(spark.createDataFrame([], "vec_id bigint, vector array<bigint>")).count() == 0


def test_boxes_leave_few_candidates_and_never_the_nearest_out():
    draw = np.random.default_rng(6)
    centres = draw.normal(0, 60, (16, 64))
    points = np.concatenate([np.floor(centre + draw.normal(0, 4, (300, 64))) for centre in centres]).astype(np.int64)
    centroids = np.floor(centres).astype(np.int64)
    keys = hilbert_keys(np.clip(points // 60 + 2, 0, 3))
    ordered = points[sorted(range(len(points)), key=lambda i: keys[i].tobytes())]
    left = []
    for first in range(0, len(points), BLOCK):
        block = ordered[first : first + BLOCK]
        may = candidates(block.min(axis=0), block.max(axis=0), centroids)
        assert set(((block[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)) <= set(may)
        left.append(len(may))
    assert np.mean(left) < 6


def test_neighbours_on_the_curve_touch():
    grid = np.array([(x, y, z) for x in range(4) for y in range(4) for z in range(4)])
    keys = hilbert_keys(grid)
    ordered = grid[sorted(range(64), key=lambda i: keys[i].tobytes())]
    assert (np.abs(np.diff(ordered, axis=0)).sum(axis=1) == 1).all()


def test_only_whole_finite_vectors_are_kept(spark):
    rows = [(1, [0.5, -0.01]), (2, None), (3, [1.0]), (4, [1.0, None]), (5, [math.nan, 1.0]), (6, [math.inf, 1.0]), (7, [0.0, 0.0]), (8, [])]
    found = whole_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>"), length=2).collect()
    assert sorted(tuple(row) for row in found) == [(1, [32, -1]), (7, [0, 0])]
