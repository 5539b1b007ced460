"""Find stretches of text that repeat with a period, such as a phrase said over and over.

A run is a stretch of words in which every word equals the one ``period``
places before it, at least ``LEAST_TIMES`` periods and ``LEAST_WORDS`` words
long, that no neighbouring word extends. It shows as a maximal pair: the text
from the run's start and the text from one period later agree up to the run's
end and differ in the word before. So the runs are the maximal pairs that lie
close together for their length.

Pairs come from the tree of LCP intervals, walked from the leaves up: the
places in an interval share an opening of some length, and joining two
intervals pairs the places of one with those of the other. Places that lie
close enough for a run form one progression, all of whose members but the
first follow the same word. So a place can only pair with the nearest one on
either side, and the shorter list is looked up in the longer one. Only places
whose first words occur again in the text are sorted at all.
"""

from __future__ import annotations

from array import array
from bisect import bisect_left, insort

import numpy as np
import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from thermolake.llm.words import runs as hashed_runs
from thermolake.llm.words import word_hashes

#: A run has at least so many words and so many periods.
LEAST_WORDS = 6
LEAST_TIMES = 4
#: Words that two places of a run, one period apart, share at least.
OPENING = LEAST_WORDS - 1

Run = tuple[int, int, int]


def sorted_places(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places whose opening occurs again, sorted by the text that follows, and the words each shares with the next.

    Texts are ordered by the hashes of their words. The last place shares 0
    words with what follows. The order comes from ranks by the first 1, 2, 4,
    ... words, of which each doubling only refines places that are still tied.
    """
    n = len(words)
    _, opening, times = np.unique(hashed_runs(words, OPENING), return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[opening] > 1)
    if not len(again):
        return again, again
    rank, tied, length = np.zeros(n, np.int32), np.arange(n), 0
    following = np.unique(words, return_inverse=True)[1]
    levels = []
    while len(tied):
        key = rank[tied].astype(np.int64) * (n + 1) + following
        order = np.argsort(key, kind="stable")
        tied, key = tied[order], key[order]
        group, part = key // (n + 1), np.flatnonzero(np.diff(key, prepend=-1))
        size = np.diff(part, append=len(key))
        # A part's rank is its group's, plus the number of places in the group's earlier parts.
        first = np.searchsorted(group, group[part])
        rank = rank.copy()
        rank[tied] = np.repeat(group[part] + part - first, size)
        length = 2 * length or 1
        levels.append((length, rank))
        tied = tied[np.repeat(size > 1, size)]
        after = tied + length
        following = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
    places = again[np.argsort(rank[again])]
    a, b = places[:-1], places[1:]
    shared = np.zeros(len(places), np.int64)
    for length, level in reversed(levels):
        same = (np.maximum(a, b) < n) & (level[np.minimum(a, n - 1)] == level[np.minimum(b, n - 1)])
        a, b = a + length * same, b + length * same
        shared[:-1] += length * same
    return places, shared


def find_runs(words: np.ndarray) -> list[Run]:
    """All runs of a text as (start, length, period), by start and then period; ``words`` holds a 64-bit hash for every word."""
    if len(words) < LEAST_WORDS:
        return []
    places, shared = sorted_places(words)
    before = [None, *words[:-1].tolist()] if len(places) else []
    periods: dict[tuple[int, int], int] = {}

    def pair(i: int, j: int, common: int) -> None:
        period = j - i
        if common >= (LEAST_TIMES - 1) * period and period + common >= LEAST_WORDS and before[i] != before[j]:
            stretch = i, period + common
            periods[stretch] = min(period, periods.get(stretch, period))

    def join(one: array, other: array, common: int) -> array:
        """Unite the places of two intervals, which share ``common`` words, and note the runs between them."""
        few, many = (one, other) if len(one) <= len(other) else (other, one)
        for i in few:
            at = bisect_left(many, i)
            if at < len(many):
                pair(i, many[at], common)
            if at:
                pair(many[at - 1], i, common)
        for i in few:
            insort(many, i)
        return many

    waiting: list[tuple[int, array]] = []
    for place, common in zip(places.tolist(), shared.tolist()):
        interval = array("q", [place])
        while waiting and waiting[-1][0] >= common:
            depth, earlier = waiting.pop()
            interval = join(earlier, interval, depth)
        if common >= OPENING:
            waiting.append((common, interval))
    return sorted(((start, length, period) for (start, length), period in periods.items()), key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> list[bytes]:
    """The words without repetitions: of every run, only the first period stays."""
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[i] for i in np.flatnonzero(kept)]


_RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])


@pandas_udf(T.StructType().add("n_words", "long").add("runs", T.ArrayType(_RUN)).add("collapsed", "string"))
def periodic_runs(text: pd.Series) -> pd.DataFrame:
    """Words, runs and collapsed text of a text column; case matters, and null counts as empty.

    ``runs`` is sorted by start and period. ``collapsed`` holds the words that
    no run repeats, joined by single spaces.
    """
    rows = []
    for value in text:
        words = value.encode().split() if value else []
        runs = find_runs(word_hashes(words))
        kept = collapse(words, runs) if runs else words
        rows.append((len(words), [dict(zip(("start", "length", "period"), run)) for run in runs], b" ".join(kept).decode()))
    return pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])
