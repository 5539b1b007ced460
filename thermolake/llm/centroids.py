"""Cluster vectors around centroids, skipping distances that a table of pivot distances rules out.

Every vector's distances to a few fixed pivots are stored once. In each round
the centroids are measured against the same pivots. The two differ by no more
than the distance between vector and centroid, so most centroids turn out to be
farther than the best one known and are never compared. The others get their
exact distance, in whole numbers.

Vectors are turned into whole numbers first, and centroids are rounded down to
whole numbers, so results don't depend on the order of the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.llm.tables import save

PIVOTS = 12
#: Pivots are chosen far apart among so many vectors.
CANDIDATES = 256
#: Squared distances of larger components would not fit 64 bits.
LARGEST = 1 << 27
#: Share by which stored pivot distances may be off, from rounding.
_SLACK = 1e-6


def whole_numbers(vector: str, dimensions: int, scale: float) -> Column:
    """The vector's components times ``scale``, rounded down; null unless all ``dimensions`` of them are finite."""
    usable = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < F.lit(float("inf")), F.lit(False)))
    scaled = F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(scale))))
    return F.when((F.size(vector) == dimensions) & usable, scaled)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def squared(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Exact squared distances of whole-number vectors to one of them."""
    gaps = points - centre
    return np.einsum("ij,ij->i", gaps, gaps)


def far_apart(points: np.ndarray, count: int) -> np.ndarray:
    """Up to ``count`` different vectors, each the farthest from those before it."""
    chosen, gap = [0], squared(points, points[0])
    while len(chosen) < count and gap.max() > 0:
        chosen.append(int(gap.argmax()))
        gap = np.minimum(gap, squared(points, points[chosen[-1]]))
    return points[chosen]


def nearest(points: np.ndarray, to_pivots: np.ndarray, centres: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of each vector's nearest centroid, the smallest if several are, and the squared distance to it."""
    between = np.sqrt(np.stack([squared(pivots, c) for c in centres]).astype(float))
    least = np.zeros((len(points), len(centres)))
    for pivot in range(len(pivots)):
        np.maximum(least, np.abs(to_pivots[:, pivot : pivot + 1] - between[:, pivot]), out=least)
    least -= _SLACK * (to_pivots.max(axis=1, keepdims=True) + between.max(axis=1))
    cluster = least.argmin(axis=1)
    gaps = points - centres[cluster]
    distance = np.einsum("ij,ij->i", gaps, gaps)
    for centre in range(len(centres)):
        rows = np.flatnonzero((least[:, centre] <= np.sqrt(distance)) & (cluster != centre))
        exact = squared(points[rows], centres[centre])
        better = (exact < distance[rows]) | ((exact == distance[rows]) & (centre < cluster[rows]))
        rows = rows[better]
        cluster[rows], distance[rows] = centre, exact[better]
    return cluster, distance


def _with_pivot_distances(points: DataFrame, pivots: np.ndarray) -> DataFrame:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _matrix(batch.column("point"), pivots.shape[1])
            if len(values) and np.abs(values).max() > LARGEST:
                raise ValueError(f"a scaled component exceeds {LARGEST}; use a smaller scale")
            table = np.sqrt(np.stack([squared(values, p) for p in pivots], axis=1).astype(float)).astype(np.float32)
            lists = pa.ListArray.from_arrays(np.arange(0, table.size + 1, len(pivots), dtype=np.int32), table.ravel())
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("point"), lists], ["id", "point", "to_pivots"])

    return points.mapInArrow(measure, f"id {points.schema['id'].dataType.simpleString()}, point array<long>, to_pivots array<float>")


def _placed(centres: np.ndarray, pivots: np.ndarray) -> Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray, np.ndarray]]:
    def place(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        values = _matrix(batch.column("point"), centres.shape[1])
        return values, *nearest(values, _matrix(batch.column("to_pivots"), len(pivots)).astype(float), centres, pivots)

    return place


def _moved(points: DataFrame, centres: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the mean of the vectors nearest to it, rounded down."""
    place, (k, width) = _placed(centres, pivots), centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((k, width + 1), np.int64)  # the last column counts vectors
        for batch in batches:
            values, cluster, _ = place(batch)
            for centre in np.unique(cluster):
                inside = values[cluster == centre]
                totals[centre] += np.append(inside.sum(axis=0), len(inside))
        at, total = np.arange(totals.size), totals.ravel()
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total)], ["at", "total"])

    sums = np.zeros(k * (width + 1), object)
    for row in points.mapInArrow(add, "at long, total long").groupBy("at").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row["at"]] = int(row["total"])
    moved = centres.copy()
    for centre, (*total, count) in enumerate(sums.reshape(k, width + 1)):
        if count:
            moved[centre] = [t // count for t in total]
    return moved


def cluster(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding",
    k: int = 16, rounds: int = 3, dimensions: int = 64, scale: float = 64, seed: int = 1,
) -> DataFrame:
    """Cluster of every usable vector after ``rounds`` rounds.

    Returns the key, ``cluster`` (number of the nearest centroid), ``distance``
    (squared, of the scaled vectors), ``cluster_inertia`` and ``inertia`` (its
    sum over the cluster and over all) and ``centroid``. Vectors that are null,
    of another length, or hold null or non-finite components are left out.
    The first centroids are the vectors whose keys have the smallest hashes;
    fewer than ``k`` vectors give as many centroids. A centroid that loses all
    its vectors stays where it is. Equal vectors, and rows that share a key,
    count one by one. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    points = vectors.select(F.col(key).alias("id"), whole_numbers(vector, dimensions, scale).alias("point")).filter("point is not null")
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256).asc_nulls_last()
    first = [row["point"] for row in points.orderBy(draw, "point").limit(max(k, CANDIDATES)).collect()]
    outcome = "cluster int, distance long, cluster_inertia long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], f"`{key}` {vectors.schema[key].dataType.simpleString()}, {outcome}")
    pivots, centres = far_apart(np.array(first), PIVOTS), np.array(first[:k])
    measured = save(_with_pivot_distances(points, pivots), "pivot-distances")
    for _ in range(rounds):
        centres = _moved(measured, centres, pivots)
    place = _placed(centres, pivots)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, number, distance = place(batch)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number.astype(np.int32)), pa.array(distance)], ["id", "cluster", "distance"])

    assigned = save(measured.mapInArrow(assign, f"id {measured.schema['id'].dataType.simpleString()}, cluster int, distance long"), "clusters")
    sums = {row["cluster"]: row["total"] for row in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    found = [(number, total, sum(sums.values()), centres[number].tolist()) for number, total in sums.items()]
    clusters = spark.createDataFrame(found, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned.join(F.broadcast(clusters), "cluster").select(F.col("id").alias(key), "cluster", "distance", "cluster_inertia", "inertia", "centroid")
