"""Remove passages that repeat across documents or within one.

Every run of several consecutive sentences is hashed and joined over all
documents. Sentences that any run but the first of its kind covers are
removed. The first run is the one in the document with the smallest key, and
within a document the earliest.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from xxhash import xxh3_64_intdigest

from thermolake.llm.tables import save
from thermolake.llm.words import mix, word_hashes

#: A run has at least so many sentences and characters.
RUN_SENTENCES = 3
RUN_CHARACTERS = 60
#: A sentence of more words is cut into parts of at most so many.
SENTENCE_WORDS = 12

_SENTENCE_END = re.compile(r"(?<=[.!?…])(?=\s)|(?<=[。！？])|(?=\n)")
_WORD = re.compile(r"\s*\S+(?:\s+\Z)?")
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))


def part_starts(plain: list[str], lengths: list[int]) -> list[int]:
    """Places in ``plain`` where parts of sentences start; these have the given lengths, each over SENTENCE_WORDS.

    Of any SENTENCE_WORDS words in a row, the one with the smallest hash starts
    a part, the last one if several have it. So the words alone decide, and a
    passage is cut alike wherever in a sentence it begins.
    """
    low = np.uint64(2**32 - 1)
    hashes = np.fromiter(map(xxh3_64_intdigest, plain), np.uint64, len(plain))
    least = (hashes | low) - np.arange(len(plain), dtype=np.uint64)  # of equal hashes, the last is smallest
    width = 1
    while width < SENTENCE_WORDS:
        step = min(width, SENTENCE_WORDS - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    ends = np.cumsum(lengths)
    within = np.ones(len(plain), bool)
    within[(ends[:, None] - np.arange(1, SENTENCE_WORDS)).ravel()] = False
    starts = np.zeros(len(plain), bool)
    starts[(low - (least[within[: len(least)]] & low)).astype(np.int64)] = True
    starts[0] = starts[ends[:-1]] = True
    return np.flatnonzero(starts).tolist()


def sentences(text: str) -> list[str]:
    """Consecutive parts of a text that join to the whole text."""
    whole: list[str] = []
    for part in _SENTENCE_END.split(text):
        if whole and (not part or part.isspace()):
            whole[-1] += part
        else:
            whole.append(part)
    plain: list[str] = []
    lengths: dict[int, int] = {}
    for i, part in enumerate(whole):
        if len(part) > 2 * SENTENCE_WORDS and len(tokens := part.lower().split()) > SENTENCE_WORDS:
            plain += tokens
            lengths[i] = len(tokens)
    if not lengths:
        return whole
    starts = part_starts(plain, list(lengths.values()))
    words = [word for i in lengths for word in _WORD.findall(whole[i])]
    pieces = ["".join(words[a:b]) for a, b in zip(starts, [*starts[1:], len(words)])]
    parts: list[str] = []
    done = used = words_used = 0
    for i, length in lengths.items():
        words_used += length
        end = bisect_left(starts, words_used)
        parts += whole[done:i] + pieces[used:end]
        done, used = i + 1, end
    return parts + whole[done:]


def sentence_runs(parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of the shortest long enough run from each sentence; case and white space don't count."""
    plain = [" ".join(part.lower().split()).encode() for part in parts]
    reach = np.cumsum([0, *map(len, plain)])
    starts = np.arange(len(parts))
    ends = np.maximum(starts + RUN_SENTENCES, np.searchsorted(reach, reach[:-1] + RUN_CHARACTERS))
    starts, ends = starts[ends <= len(parts)], ends[ends <= len(parts)]
    powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(parts), _BASE)]), dtype=np.uint64)
    shifts = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(len(parts), _INVERSE)]), dtype=np.uint64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(word_hashes(plain) * powers[:-1], dtype=np.uint64)])
    return starts, ends, mix((sums[ends] - sums[starts]) * shifts[starts]).view(np.int64)


def without_repeats(text: str | None, elsewhere: np.ndarray | None) -> tuple[str | None, int]:
    """The text without repeated passages, and how many sentences were removed.

    ``elsewhere`` holds the hashes of runs that an earlier document has.
    """
    if not text:
        return text, 0
    parts = sentences(text)
    starts, ends, hashes = sentence_runs(parts)
    repeated = np.zeros(len(hashes), bool) if elsewhere is None else np.isin(hashes, elsewhere)
    _, first, which = np.unique(hashes, return_index=True, return_inverse=True)
    repeated |= starts >= ends[first][which]
    if not repeated.any():
        return text, 0
    edges = np.zeros(len(parts) + 1, np.int64)
    np.add.at(edges, starts[repeated], 1)
    np.add.at(edges, ends[repeated], -1)
    kept = np.cumsum(edges[:-1]) == 0
    return "".join(part for part, keep in zip(parts, kept) if keep), int((~kept).sum())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace ``text`` by the text without repeated passages and add ``removed_sentences``.

    All other columns and all rows stay; a text that only repeats others
    becomes empty. Null texts stay null. Rows that share a key count as one
    document, so they don't repeat each other; rows with a null key lose only
    what they repeat themselves. ``removed_sentences`` is replaced if present.
    """

    def hash_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.unique(sentence_runs(sentences(value))[2]) for value in batch["text"]]
            yield pd.DataFrame({
                "run": np.concatenate([np.empty(0, np.int64), *found]), "k": np.repeat(batch["k"], list(map(len, found))),
            })

    key_type = docs.schema[key].dataType.simpleString()
    texts = docs.select(F.col(key).alias("k"), F.col(text).alias("text")).dropna()
    runs = save(texts.mapInPandas(hash_runs, f"run long, k {key_type}"), "sentence-runs")
    # Dealt by run once, for the first holder of each run and for those after it; the filter keeps both readers' plans alike.
    dealt = runs.filter("run is not null and k is not null").repartition("run")
    holders = dealt.groupBy("run").agg(F.min("k").alias("first"), F.max("k").alias("last")).filter("first < last")
    later = dealt.join(holders.select("run", "first"), "run").filter("k > first").groupBy("k").agg(F.collect_set("run").alias("_runs"))

    # Spark evaluates a deterministic function again for every filter on its result.
    def clean(texts: pd.Series, repeated: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([without_repeats(t, r) for t, r in zip(texts, repeated)], columns=["text", "removed"])

    cleaned = pandas_udf(clean, "text string, removed int").asNondeterministic()
    names = [c for c in docs.columns if c != "removed_sentences"]
    # The caller's columns travel in one, so that their names can't clash with those used here.
    rows = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.struct(*[c for c in names if c != text]).alias("row"))
    joined = rows.join(later, F.col("id") == F.col("k"), "left").select("row", cleaned("text", "_runs").alias("clean"))
    columns: list[Column] = [F.col("clean.text").alias(c) if c == text else F.col("row")[c].alias(c) for c in names]
    return joined.select(*columns, F.col("clean.removed").alias("removed_sentences"))
