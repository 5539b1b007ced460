"""A text quality classifier: naive Bayes features with a linear support vector machine.

A text is the set of its n-grams. Every n-gram weighs the logarithm of how
much more often it occurs in good texts than in bad ones. A linear model with
hinge loss is fitted on these vectors by dual coordinate descent, and its
margins are turned into probabilities on texts it has not seen.

N-grams are taken from three views of the whole text: its bytes, its bytes
reduced to kinds (lower case, capital, digit, space, each punctuation mark),
and the pattern in which its last four words recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from thermolake.llm.words import word_hashes, words

FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

_KINDS = np.arange(256, dtype=np.uint8)
_KINDS[ord("a") : ord("z") + 1] = ord("a")
_KINDS[128:] = ord("a")
_KINDS[ord("A") : ord("Z") + 1] = ord("A")
_KINDS[ord("0") : ord("9") + 1] = ord("0")
_KINDS[9:14] = ord(" ")


def _ngrams(values: np.ndarray, size: int, view: int) -> np.ndarray:
    """Feature numbers of all runs of ``size`` (up to 7) bytes; the last 8 bytes are padding."""
    windows = np.ndarray((len(values) - 8,), "<u8", np.ascontiguousarray(values), 0, (1,))
    grams = (windows & np.uint64((1 << 8 * size) - 1)) + np.uint64(view << 56)
    return (grams * _SPREAD) >> np.uint64(64 - FEATURE_BITS)


def features(text: str | None) -> np.ndarray:
    """Sorted distinct feature numbers of a whole text; none for null or empty texts."""
    if not text:
        return np.empty(0, np.int64)
    raw = np.frombuffer(text.encode() + bytes(8), np.uint8)
    hashes = word_hashes(words(text))
    recurring = np.zeros(len(hashes) + 8, np.uint8)
    for lag in (4, 3, 2, 1):
        if len(hashes) > lag:
            recurring[lag : len(hashes)][hashes[lag:] == hashes[:-lag]] = lag
    seen = np.zeros(FEATURES, bool)
    for grams in (_ngrams(raw, 4, 1), _ngrams(_KINDS[raw], 6, 2), _ngrams(recurring, 5, 3)):
        seen[grams] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class Model:
    """Weights of a fitted classifier."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float = 1.0
    shift: float = 0.0

    def margin(self, found: np.ndarray) -> float:
        """Signed distance from the boundary of a text with these features, scaled to unit length."""
        ratios = self.ratios[found].astype(np.float64)
        return float(ratios @ self.weights[found]) / max(1e-9, float(np.sqrt(ratios @ ratios))) + self.bias

    def score(self, text: str | None) -> float:
        """Probability that the text is good."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.shift, -500, 500))))


def descend(rows: list[np.ndarray], good: np.ndarray, passes: int = 10, cost: float = 1.0) -> Model:
    """Fit ratios and hinge-loss weights by dual coordinate descent; both classes weigh the same."""
    counts = np.ones((2, FEATURES))
    for found, label in zip(rows, good):
        counts[int(label), found] += 1
    ratios = (np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())).astype(np.float32)
    vectors = [ratios[found] / max(1e-9, float(np.linalg.norm(ratios[found]))) for found in rows]
    sides = np.where(good, 1.0, -1.0)
    most = cost * len(good) / 2 / np.where(good, max(1, good.sum()), max(1, (~good).sum()))
    weights, bias, duals = np.zeros(FEATURES, np.float32), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(0)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            gradient = sides[i] * (float(weights[rows[i]] @ vectors[i]) + bias) - 1
            dual = min(max(duals[i] - gradient / 2, 0.0), most[i])  # a unit vector and its bias term: squared length 2
            step = (dual - duals[i]) * sides[i]
            if step:
                weights[rows[i]] += np.float32(step) * vectors[i]
                bias += step
                duals[i] = dual
    return Model(ratios, weights, bias)


def calibrate(margins: np.ndarray, good: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the logistic curve that turns margins into probabilities (Platt scaling)."""
    n_good, n_bad = good.sum(), (~good).sum()
    wanted = np.where(good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.stack([margins, np.ones(len(margins))])
    curve = np.array([1.0, 0.0])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(curve @ inputs, -30, 30)))
        slopes = inputs @ (wanted - chance) - 1e-3 * curve
        curvature = (inputs * chance * (1 - chance)) @ inputs.T + 1e-3 * np.eye(2)
        change = np.linalg.solve(curvature, slopes)
        curve = curve + change * min(1.0, 2.0 / max(1e-9, float(np.abs(change).max())))
    return float(curve[0]), float(curve[1])


def fit_rows(texts: list[str | None], good: np.ndarray) -> Model:
    """Fit on four fifths of the rows and calibrate on the others.

    Without rows of both classes every text scores the smoothed share of good rows.
    """
    if good.all() or not good.any():
        share = (good.sum() + 1) / (len(good) + 2)
        nothing = np.zeros(FEATURES, np.float32)
        return Model(nothing, nothing, 0.0, 0.0, float(np.log(share / (1 - share))))
    rows = [features(text) for text in texts]
    unseen = np.arange(len(rows)) % 5 == 4
    if len({*good[unseen]}) < 2 or len({*good[~unseen]}) < 2:
        unseen = np.zeros(len(rows), bool)
    model = descend([r for r, u in zip(rows, unseen) if not u], good[~unseen])
    checked = unseen if unseen.any() else ~unseen
    margins = np.array([model.margin(r) for r, c in zip(rows, checked) if c])
    model.slope, model.shift = calibrate(margins, good[checked])
    return model


def fit(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality",
        most_rows: int = 8000) -> Model:
    """Fit a classifier on at most ``most_rows`` labelled texts.

    ``labels`` has the key and a 0/1 label; rows with a null key or label are
    ignored. The rows used are those whose keys have the smallest hashes, so
    the sample depends on neither order nor partitioning. It is fitted in one
    task, whose size the bound fixes.
    """
    chosen = (
        labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("label"))
        .dropna()
        .orderBy(F.xxhash64("k"), "k", "label")
        .limit(most_rows)
    )
    sample = (
        docs.select(F.col(key).alias("k"), F.col(text).alias("text"))
        .join(F.broadcast(chosen), "k")
        .repartition(1)
        .sortWithinPartitions(F.xxhash64("k"), "k", "label", "text")
    )

    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"text": [], "label": []}), *batches])
        model = fit_rows(rows["text"].tolist(), rows["label"].to_numpy() == 1)
        yield pd.DataFrame({
            "ratios": [model.ratios.tobytes()], "weights": [model.weights.tobytes()],
            "bias": [model.bias], "slope": [model.slope], "shift": [model.shift],
        })

    fitted = sample.mapInPandas(train, "ratios binary, weights binary, bias double, slope double, shift double").collect()
    if not fitted:
        return fit_rows([], np.empty(0, bool))
    row = fitted[0]
    return Model(np.frombuffer(row.ratios, np.float32), np.frombuffer(row.weights, np.float32), row.bias, row.slope, row.shift)


def score(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A column with the probability from 0 to 1 that ``text`` is good, read as a whole; null counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def apply(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype("float64")

    return apply(F.col(text))
