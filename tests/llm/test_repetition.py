"""Periodic runs equal those that a search of every period finds."""

from __future__ import annotations

import random

from thermolake.llm.periodic_runs import collapse, find_runs, periodic_runs
from thermolake.llm.words import word_hashes


def every_run(words: list[bytes]) -> list[tuple[int, int, int]]:
    """Runs found by comparing the text with itself, shifted by every period; the smallest period of a stretch counts."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                if i - start + period >= max(6, 4 * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda run: (run[0], run[2]))


def made_up_words(draw: random.Random) -> list[bytes]:
    """Words of a small made-up vocabulary, with a phrase said several times in most texts."""
    words = [b"w%d" % draw.randrange(draw.choice([1, 2, 3, 50])) for _ in range(draw.randrange(50))]
    if words and draw.random() < 0.7:
        start = draw.randrange(len(words))
        words[start:start] = words[start : start + draw.randint(1, 7)] * draw.randint(2, 9)
    return words


def test_runs_equal_a_search_of_every_period():
    draw = random.Random(5)
    for _ in range(3000):
        words = made_up_words(draw)
        assert find_runs(word_hashes(words)) == every_run(words), words


def test_only_the_first_period_of_a_run_stays():
    words = b"he said no no no no no no and left and left and left and left again".split()
    runs = find_runs(word_hashes(words))
    assert runs == [(2, 6, 1), (8, 8, 2)]
    assert b" ".join(collapse(words, runs)) == b"he said no and left again"


def test_odd_texts(spark):
    texts = ["a b " * 50_000, None, "", " \n\t", "one two", "x " * 6, "x " * 5, "X x X x X x X x"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = [r.f for r in rows.select("id", periodic_runs("text").alias("f")).orderBy("id").collect()]
    assert [r.n_words for r in got] == [100_000, 0, 0, 0, 1, 6, 5, 8]
    assert [[tuple(x) for x in r.runs] for r in got] == [[(0, 100_000, 2)], [], [], [], [], [(0, 6, 1)], [], [(0, 8, 2)]]
    assert [r.collapsed for r in got] == ["a b", "", "", "", "one two", "x", "x x x x x", "X x"]
    assert rows.limit(0).select(periodic_runs("text")).count() == 0
