"""Embedding links against brute force."""

import numpy as np

from thermolake.llm import embeddings


def brute(rows, least=0.98):
    points = {i: (label, embeddings.unit(v)) for i, v, label in rows}
    links = {
        i: [j for j, (m, q) in points.items() if j != i and l is not None and l == m and p is not None and q is not None and p @ q >= least]
        for i, (l, p) in points.items()
    }
    return links


def component(links, start):
    seen, todo = {start}, [start]
    while todo:
        for j in links[todo.pop()]:
            if j not in seen:
                seen.add(j)
                todo.append(j)
    return min(seen)


def test_links_equal_brute_force(spark):
    """Made-up vectors: random ones, close pairs, a chain, a dense group, exact copies and unusable values."""
    random = np.random.default_rng(3)
    vectors = list(random.normal(size=(1500, 16)))
    vectors += [v + random.normal(size=16) * 0.02 for v in vectors[:200]]
    vectors += [vectors[7] + random.normal(size=16) * 0.05 for _ in range(150)]
    vectors += [vectors[9]] * 40
    rows = [(i, v.tolist(), i % 2 if i < 1500 else (i - 1500) % 2 if i < 1700 else 1) for i, v in enumerate(vectors)]
    n = len(rows)
    rows += [(n, None, 1), (n + 1, [0.0] * 16, 1), (n + 2, [float("nan")] * 16, 1), (n + 3, rows[0][1], None), (n + 4, [None] * 16, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {r.vec_id: r for r in embeddings.near_duplicates(table).collect()}
    links = brute(rows)
    assert len(found) == len(rows) and all(found[n + i].n_links == 0 and found[n + i].kept for i in range(5))
    total = sum(map(len, links.values()))
    assert all(found[i].n_links <= len(links[i]) for i in links) and sum(r.n_links for r in found.values()) >= 0.95 * total
    same = sum(found[i].component_id == component(links, i) for i in links)
    assert same >= 0.98 * len(rows)


def test_empty_and_tiny_tables(spark):
    table = spark.createDataFrame([(1, [1.0, 0.0], 0), (2, [1.0, 0.0], 0), (3, [0.0, 1.0], 0)], "vec_id long, embedding array<float>, label int")
    assert {(r.vec_id, r.n_links, r.component_id, r.kept) for r in embeddings.near_duplicates(table).collect()} == {
        (1, 1, 1, True), (2, 1, 1, False), (3, 0, 3, True),
    }
    assert embeddings.near_duplicates(table.limit(0)).count() == 0
