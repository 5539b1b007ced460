"""Link nearly equal embeddings through a pruned neighbour graph.

Equal vectors form one point. The points of a label are dealt to cells around
pivots, each point to the cells of its nearest pivots, so cells overlap. Within
a cell, points are clustered again into overlapping clusters. In each cluster a
point keeps a few neighbours, chosen so that none is much closer to another one
than to the point itself. The lists of all clusters are united into one flat
graph. A greedy walk from the cell's medoid and the point's own place lead to
its surroundings, and the search expands through all points within range.
Every link is verified in double precision, and an audit compares a sample of
vectors with all others. Vectors are shuffled once; all else moves ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_128_digest

from thermolake.llm.components import components
from thermolake.llm.tables import save, sized

#: Points of a cell, on average, before overlap.
CELL_POINTS = 1000
#: Most pivots in all; bounds what is broadcast. With more points than this allows for, cells grow.
MOST_PIVOTS = 16_384
OVERLAP = 3
#: Points of a cluster, and clusters that a point belongs to.
CLUSTER_POINTS, CLUSTERS = 400, 2
#: Neighbours that a point keeps in each cluster, chosen among so many nearest ones.
DEGREE, NEAREST = 10, 24
#: A neighbour is left out if a chosen one is this many times closer to it than the point is.
SLACK = 1.2
_ROWS = 1024
#: Points looked for at a time, times points of the cell.
_SEEN = 1 << 18

Graph = tuple[np.ndarray, np.ndarray]


def unit(vector: np.ndarray | None) -> np.ndarray | None:
    """The vector at length 1 in double precision, or None if it is null, zero or not finite throughout."""
    if vector is None:
        return None
    values = np.asarray(vector, np.float64)
    largest = np.abs(values).max(initial=0.0)
    if not np.isfinite(largest) or largest == 0:
        return None
    values = values / largest
    return values / np.sqrt(values @ values)


def pruned_neighbours(points: np.ndarray) -> np.ndarray:
    """For every unit vector of a cluster the places of its chosen neighbours; -1 fills up short lists."""
    n = len(points)
    chosen = np.full((n, DEGREE), -1)
    most = min(NEAREST, n - 1)
    for i in range(0, n if most else 0, _ROWS):
        likeness = points[i : i + _ROWS] @ points.T
        likeness[np.arange(len(likeness)), np.arange(i, i + len(likeness))] = -np.inf
        nearest = np.argpartition(likeness, n - most, axis=1)[:, n - most :]
        values = np.take_along_axis(likeness, nearest, 1)
        order = np.argsort(-values, axis=1, kind="stable")
        nearest, values = np.take_along_axis(nearest, order, 1), np.take_along_axis(values, order, 1)
        around = points[nearest]
        gaps = 1 - around @ around.transpose(0, 2, 1)  # squared distances, halved
        open_, count = np.ones(nearest.shape, bool), np.zeros(len(nearest), np.int64)
        for j in range(most):
            rows = np.flatnonzero(open_[:, j] & (count < DEGREE))
            chosen[i + rows, count[rows]] = nearest[rows, j]
            count[rows] += 1
            open_[rows] &= SLACK**2 * gaps[rows, j] > 1 - values[rows]
    return chosen


def flat_graph(points: np.ndarray) -> Graph:
    """United neighbour lists of overlapping clusters, in both directions.

    Point ``i`` has the neighbours ``near[starts[i]:starts[i + 1]]``.
    """
    n = len(points)
    single = points.astype(np.float32)
    centres = single[np.linspace(0, n - 1, 1 + n // CLUSTER_POINTS, dtype=np.int64)]
    member = np.argsort(-(single @ centres.T), axis=1, kind="stable")[:, :CLUSTERS]
    links = [np.empty(0, np.int64)]
    for cluster in range(len(centres)):
        places = np.flatnonzero((member == cluster).any(axis=1))
        chosen = pruned_neighbours(single[places])
        at, slot = np.nonzero(chosen >= 0)
        a, b = places[at], places[chosen[at, slot]]
        links += [a * n + b, b * n + a]
    a, b = np.divmod(np.unique(np.concatenate(links)), n)
    return np.searchsorted(a, np.arange(n + 1)), b


def _expand(graph: Graph, by: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All neighbours of the points ``at``, each with the ``by`` it was reached for."""
    starts, near = graph
    counts = starts[at + 1] - starts[at]
    first = np.cumsum(counts) - counts
    places = np.arange(counts.sum()) + np.repeat(starts[at] - first, counts)
    return np.repeat(by, counts), near[places]


def search(points: np.ndarray, graph: Graph, medoid: int, wanted: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (place in ``wanted``, place in ``points``) with a cosine of at least ``least``, found along the graph."""
    queries, rows = points[wanted], np.arange(len(wanted))
    at, value, moving = np.full(len(wanted), medoid), queries @ points[medoid], rows
    while len(moving):  # walk to ever closer points
        by, near = _expand(graph, moving, at[moving])
        likeness = np.einsum("ij,ij->i", queries[by], points[near])
        order = np.lexsort((likeness, by))
        best = order[np.flatnonzero(np.diff(by[order], append=-1))]
        best = best[likeness[best] > value[by[best]] + 1e-12]
        moving = by[best]
        at[moving], value[moving] = near[best], likeness[best]
    seen = np.zeros((len(wanted), len(points)), bool)
    arrived = (value >= least) & (at != wanted)
    by, at = np.concatenate([rows, rows[arrived]]), np.concatenate([wanted, at[arrived]])
    seen[by, at] = True
    found = [(by, at)]
    while len(by):  # leave no point within range unexpanded
        by, at = _expand(graph, by, at)
        fresh = ~seen[by, at]
        seen[by[fresh], at[fresh]] = True
        by, at = np.divmod(np.unique(by[fresh] * len(points) + at[fresh]), len(points))
        close = np.einsum("ij,ij->i", queries[by], points[at]) >= least
        by, at = by[close], at[close]
        found.append((by, at))
    by, at = (np.concatenate(x) for x in zip(*found))
    other = at != wanted[by]
    return by[other], at[other]


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest place that each of ``n`` points reaches by the links."""
    root = np.arange(n)
    while True:
        least = root.copy()
        np.minimum.at(least, a, root[b])
        np.minimum.at(least, b, root[a])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _cells(points: DataFrame, n: int, least: float, overlap: int) -> DataFrame:
    """Each point once for every cell it belongs to; ``rank`` 0 marks the nearest one.

    A cell is left out if its pivot is so much farther than the nearest one
    that no point linked to this one can be at home there.
    """
    share = min(1 / CELL_POINTS, MOST_PIVOTS / 2 / max(1, n))
    picked = points.filter(F.pmod(F.xxhash64("point"), F.lit(1 << 30)) < F.lit(int(share * (1 << 30)))).limit(MOST_PIVOTS)
    pivots: dict[str, list] = {}
    for row in picked.select("kind", "point", "vector").collect():
        pivots.setdefault(row.kind, []).append((row.point, unit(row.vector)))
    shared = points.sparkSession.sparkContext.broadcast({k: np.array([p for _, p in sorted(v, key=lambda x: x[0])]) for k, v in pivots.items()})
    reach = 2 * np.arccos(least)

    @pandas_udf("array<int>")
    def nearest(kinds: pd.Series, vectors: pd.Series) -> pd.Series:
        out = np.empty(len(kinds), object)
        for kind, places in kinds.groupby(kinds).indices.items():
            around = shared.value.get(kind)
            if around is None:
                around = np.zeros((1, len(vectors.iloc[places[0]])))
            angles = np.arccos(np.clip(np.stack([unit(v) for v in vectors.iloc[places]]) @ around.T, -1, 1))
            order = np.argsort(angles, axis=1, kind="stable")[:, :overlap].astype(np.int32)
            angles = np.take_along_axis(angles, order, 1)
            for place, row, near in zip(places, order, angles <= angles[:, :1] + reach + 1e-6):
                out[place] = row[near]
        return pd.Series(out)

    return points.select("*", F.posexplode(nearest("kind", "vector")).alias("rank", "cell"))


def _linked(points: DataFrame, n: int, least: float, overlap: int) -> DataFrame:
    """Linked points: ``point`` with the number of rows it links to (``others``), its ``id`` and a ``root`` in its component."""

    def look(cell: pd.DataFrame) -> pd.DataFrame:
        cell = cell.drop_duplicates("point").sort_values(["id", "point"], ignore_index=True)
        ids, copies, home = cell["id"].to_numpy(), cell["copies"].to_numpy(), cell["rank"].to_numpy() == 0
        places = np.stack([unit(v) for v in cell["vector"]])
        graph = flat_graph(places)
        medoid = int(np.argmax(places @ places.mean(axis=0)))
        homes, step = np.flatnonzero(home), max(16, min(_ROWS, _SEEN // len(ids)))
        others, root = np.zeros(len(ids), np.int64), np.arange(len(ids))
        for i in range(0, len(homes), step):
            wanted = homes[i : i + step]
            by, at = search(places, graph, medoid, wanted, least)
            np.add.at(others, wanted[by], copies[at])
            root = _roots(len(ids), np.concatenate([np.arange(len(ids)), wanted[by]]), np.concatenate([root, at]))
        kept = (others > 0) | (root != np.arange(len(ids)))
        return pd.DataFrame({"point": cell["point"], "id": ids, "others": others, "root": ids[root]})[kept]

    cells = _cells(points, n, least, overlap)
    return cells.groupBy("kind", "cell").applyInPandas(look, "point binary, id long, others long, root long")


def exact_links(rows: DataFrame, least: float, sample: int) -> DataFrame:
    """Rows within range of a sample of vectors, copies and itself included: ``point`` and ``exact``.

    The sample is compared with all rows.
    """
    picked = rows.select("point").orderBy(F.xxhash64("point", "id")).limit(sample).distinct()
    chosen = rows.join(F.broadcast(picked), "point").dropDuplicates(["point"]).select("point", "kind", "vector").collect()
    by_kind: dict[str, list] = {}
    for row in chosen:
        by_kind.setdefault(row.kind, []).append((bytes(row.point), unit(row.vector)))
    shared = rows.sparkSession.sparkContext.broadcast({k: np.array([v for _, v in rows_]) for k, rows_ in by_kind.items()})
    names = {k: [p for p, _ in rows_] for k, rows_ in by_kind.items()}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = {kind: np.zeros(len(wanted), np.int64) for kind, wanted in shared.value.items()}
        for batch in batches:
            for kind, part in batch.groupby("kind"):
                if kind in counts:
                    counts[kind] += (shared.value[kind] @ np.stack([unit(v) for v in part["vector"]]).T >= least).sum(axis=1)
        for kind, found in counts.items():
            yield pd.DataFrame({"point": names[kind], "exact": found})

    counted = rows.select("kind", "vector").mapInPandas(compare, "point binary, exact long")
    return counted.groupBy("point").agg(F.sum("exact").alias("exact"))


def near_duplicates(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    least: float = 0.98, recall: float = 0.95, audited: int = 1000,
) -> DataFrame:
    """Links and component of every vector among those of its label.

    Returns one row per input row: the key (an integer), ``n_links`` (other
    vectors with a cosine of at least ``least`` found), ``component_id`` and
    ``kept`` (whether the row has the smallest key of its component). Vectors
    that are null, zero or hold null or non-finite values, and those with a
    null label or key, are linked with nothing; so are vectors of different
    lengths. Rows that share a key belong to one component. If the audit of
    ``audited`` rows finds fewer than the share ``recall`` of all links, cells
    overlap twice as much and the graph is built anew, as long as that finds
    more.
    """

    @pandas_udf("binary")
    def digest(kinds: pd.Series, values: pd.Series) -> pd.Series:
        units = map(unit, values)
        return pd.Series([None if k is None or u is None else xxh3_128_digest(k.encode() + u.tobytes()) for k, u in zip(kinds, units)])

    named = vectors.select(F.col(key).alias("id"), F.col(label).cast("string").alias("label"), F.col(vector).alias("vector"))
    kind = F.when(F.col("id").isNotNull(), F.concat("label", F.lit("/"), F.size("vector").cast("string")))
    rows = named.select("id", "vector", kind.alias("kind")).withColumn("point", digest("kind", "vector"))
    described = save(rows.select("id", "point"), "vectors")
    usable = rows.filter("point is not null")
    classes = described.filter("point is not null").groupBy("point").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    repeated = sized(save(classes.filter("copies > 1"), "repeated-vectors"))
    points = usable.join(repeated, "point", "left").filter("first is null or first = id").withColumn("copies", F.coalesce("copies", F.lit(1)))
    points = points.select("id", "kind", "point", "vector", "copies")
    exact = save(exact_links(usable, least, audited).join(repeated, "point", "left").select(
        "point", (F.col("exact") - F.coalesce("copies", F.lit(1))).alias("exact")), "audit")
    n, overlap, before = described.count(), OVERLAP, -1
    while True:
        linked = save(_linked(points, n, least, overlap), "linked")
        others = linked.filter("others > 0").select("point", "others")
        found, wanted = exact.join(others, "point", "left").agg(F.sum(F.least(F.coalesce("others", F.lit(0)), "exact")), F.sum("exact")).first()
        if not wanted or found >= recall * wanted or found <= before:
            break
        overlap, before = overlap * 2, found
    placed = described.join(repeated, "point", "left")
    same = placed.filter("first != id").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = save(components(linked.select(F.col("id").alias("a"), F.col("root").alias("b")).union(same)), "groups")
    n_links = F.coalesce("others", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return (
        placed.join(sized(others), "point", "left").join(sized(groups), "id", "left")
        .select(
            F.col("id").alias(key), n_links.alias("n_links"), F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
