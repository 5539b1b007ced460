"""Clusters equal those of a plain search through all centroids in exact arithmetic."""

from __future__ import annotations

import math
import random
from hashlib import sha256

import numpy as np

from thermolake.llm import centroids

Row = tuple[int, list | None, str]


def plain_clusters(rows: list[Row], k: int, rounds: int, dimensions: int) -> tuple[list[tuple], list[list[int]]]:
    usable = [
        (key, [math.floor(64 * x) for x in vector]) for key, vector, _ in rows
        if vector is not None and len(vector) == dimensions and all(x is not None and math.isfinite(x) for x in vector)
    ]
    centres = [v for _, v in sorted(usable, key=lambda row: (sha256(f"1:{row[0]}".encode()).hexdigest(), row[1]))[:k]]

    def nearest(vector):
        return min((sum((a - b) ** 2 for a, b in zip(vector, c)), i) for i, c in enumerate(centres))

    for _ in range(rounds):
        members: dict[int, list] = {}
        for _, vector in usable:
            members.setdefault(nearest(vector)[1], []).append(vector)
        for i, inside in members.items():
            centres[i] = [sum(x) // len(inside) for x in zip(*inside)]
    return sorted((key, nearest(v)[1], nearest(v)[0]) for key, v in usable), centres


def made_up_vectors(draw: random.Random, n: int, dimensions: int) -> list[Row]:
    """Vectors around a few places, with copies, repeated keys and unusable ones."""
    places = [[draw.gauss(0, 1) for _ in range(dimensions)] for _ in range(5)]
    rows = [(i, [x + draw.gauss(0, 0.3) for x in draw.choice(places)], "label") for i in range(n)]
    rows += [(n + i, rows[0][1], "copy") for i in range(n // 3)] + [(3, rows[5][1], "repeated key")]
    odd = [None, [], [0.5] * (dimensions - 1), [None] + [0.5] * (dimensions - 1)]
    odd += [[x] + [0.5] * (dimensions - 1) for x in (math.nan, math.inf, -math.inf)]
    return rows + [(10_000 + i, v, "unusable") for i, v in enumerate(odd)]


def check(spark, rows: list[Row], k: int, dimensions: int) -> None:
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster string").repartition(3)
    got = centroids.cluster(table, k=k, dimensions=dimensions).collect()
    want, centres = plain_clusters(rows, k, 3, dimensions)
    assert sorted((r.vec_id, r.cluster, r.distance) for r in got) == want
    for r in got:
        assert r.centroid == centres[r.cluster]
        assert r.cluster_inertia == sum(d for _, c, d in want if c == r.cluster)
        assert r.inertia == sum(d for *_, d in want)


def test_clusters_equal_a_plain_search(spark):
    check(spark, made_up_vectors(random.Random(1), 300, 8), 6, 8)


def test_fewer_vectors_than_centroids_and_equal_vectors(spark):
    check(spark, [(i, [float(i // 2), 0.0], "few") for i in range(5)], 16, 2)
    check(spark, [(i, [0.25, -0.25], "equal") for i in range(40)], 4, 2)


def test_nothing_usable(spark):
    table = spark.createDataFrame([(1, None), (2, [0.5])], "vec_id long, embedding array<float>")
    result = centroids.cluster(table)
    assert result.count() == 0
    assert result.columns == ["vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid"]


def test_pivots_rule_out_most_centroids_and_never_the_nearest():
    draw = np.random.default_rng(3)
    places = draw.integers(-60, 60, (16, 64)) * 4
    points = places[draw.integers(0, 16, 2000)] + draw.integers(-3, 4, (2000, 64))
    pivots = centroids.far_apart(points[:256], centroids.PIVOTS)
    to_pivots = np.sqrt(np.stack([centroids.squared(points, p) for p in pivots], axis=1).astype(float)).astype(np.float32)
    cluster, distance = centroids.nearest(points, to_pivots.astype(float), places, pivots)
    exact = np.stack([centroids.squared(points, c) for c in places], axis=1)
    assert (cluster == exact.argmin(axis=1)).all() and (distance == exact.min(axis=1)).all()
