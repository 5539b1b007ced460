"""Reject texts that an n-gram model of the whole corpus finds too predictable or too strange for their language.

The model is an interpolated, modified Kneser-Ney model over the bytes of the
text, with runs of white space as one space and all digits alike. Spark counts
the n-grams of all texts. A model of few enough n-grams is broadcast, in arrays
sorted by n-gram. For a larger one, Spark joins the orders to a table of all
n-grams' probabilities; texts look up the frequent ones in a broadcast and get
the others by a join. An n-gram's bytes, in one integer, are its own hash.

A language's middle half of documents sets its band: a document is rejected if
its perplexity lies several widths of that half above or below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from thermolake.llm.tables import save, sized
from thermolake.llm.words import runs, word_hashes

#: Bytes of the longest n-grams; at most 5, so that an n-gram and its row's number share 64 bits.
ORDER = 5
#: N-grams of each order that a broadcast holds at most.
MOST_KEPT = 1 << 20
#: Different n-grams that a task holds before it passes on its counts.
_HELD = 1 << 21
_START = b"\n" * (ORDER - 1)
_ALIKE = bytes.maketrans(b"123456789", b"000000000")

SYMBOLS = "#*$%&|<>"
_SPACES = " \t\n\x0b\x0c\r"


def plain(text: str | None) -> bytes:
    """The text as the model sees it."""
    return b" ".join(text.encode().translate(_ALIKE).split()) if text else b""


def grams(texts: list[bytes]) -> np.ndarray:
    """The n-gram that ends at each byte of the texts, in order; earlier bytes weigh more."""
    data = np.frombuffer(_START + _START.join(texts), np.uint8)
    codes = np.zeros(len(data) - ORDER + 1, np.int64)
    for i in range(ORDER):
        codes = codes << 8 | data[i : i + len(codes)]
    return codes[data[ORDER - 1 :] != _START[0]]


def _batches(texts: Iterator[pd.DataFrame]) -> Iterator[np.ndarray]:
    for batch in texts:
        yield grams([plain(text) for text in batch["text"]])


def count_grams(texts: DataFrame) -> DataFrame:
    """How often every n-gram of the longest order occurs in the column ``text``: ``gram`` and ``times``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, times = np.empty(0, np.int64), np.empty(0, np.int64)
        for codes in _batches(batches):
            new, found = np.unique(codes, return_counts=True)
            known, place = np.unique(np.concatenate([known, new]), return_inverse=True)
            times = np.bincount(place, np.concatenate([times, found])).astype(np.int64)
            if len(known) > _HELD:
                yield pd.DataFrame({"gram": known, "times": times})
                known, times = known[:0], times[:0]
        yield pd.DataFrame({"gram": known, "times": times})

    return texts.mapInPandas(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times"))


def _discount(counted: DataFrame) -> tuple[Column, int]:
    """What is taken from a count of 1, 2, and 3 or more, and the sum of all counts."""
    few = [F.count(F.when(F.col("times") == i, 1)).alias(f"n{i}") for i in range(1, 5)]
    *n, total = counted.agg(*few, F.sum("times")).first()
    share = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.0
    taken = [min(i, max(0.0, i - (i + 1) * share * n[i] / n[i - 1])) if n[i - 1] else i / 2 for i in (1, 2, 3)]
    return F.element_at(F.array(*map(F.lit, map(float, taken))), F.least("times", F.lit(3)).cast("int")), total or 0


class Model:
    """Probabilities of all orders; order ``i + 1`` has the sorted n-grams ``grams[i]`` with their own ``shares[i]``.

    ``contexts[i]`` are sorted, and ``rests[i]`` is the probability that a
    context leaves to the next shorter order.
    """

    def __init__(self) -> None:
        self.grams, self.shares, self.contexts, self.rests = [], [], [], []

    def add(self, kept: pd.DataFrame) -> None:
        """Add the next longer order from its kept n-grams and their shares."""
        kept = kept.sort_values("gram")
        contexts, at = np.unique(kept["gram"].to_numpy() >> 8, return_inverse=True)
        self.grams.append(kept["gram"].to_numpy())
        self.shares.append(kept["share"].to_numpy(np.float32))
        self.contexts.append(contexts)
        self.rests.append(np.maximum(1 - np.bincount(at, kept["share"], len(contexts)), 1e-6).astype(np.float32))

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Probability of the last byte of each n-gram after the others."""
        result = np.full(len(codes), 1 / 256)
        for i in range(len(self.grams)):
            gram = codes & ((1 << 8 * (i + 1)) - 1)
            result *= _look_up(self.contexts[i], self.rests[i], gram >> 8, 1.0)
            result += _look_up(self.grams[i], self.shares[i], gram, 0.0)
        return result


def _look_up(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, otherwise: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), otherwise)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], otherwise)


def fit(texts: DataFrame) -> Model | DataFrame:
    """Model of the column ``text`` of all rows.

    If an order has more n-grams than MOST_KEPT, the result is a table instead,
    with the probability of every longest n-gram of the texts: ``gram``,
    ``times`` and ``chance``.
    """
    counted, orders = save(count_grams(texts), "grams"), []
    for order in range(ORDER, 0, -1):
        taken, _ = _discount(counted)
        share = F.when(F.col("times") >= (2 if order > 2 else 1), F.col("times") - taken).otherwise(0.0)
        context = F.shiftright("gram", 8)
        sums = counted.groupBy(context.alias("context")).agg(F.sum("times").alias("all"), F.sum(share).alias("shared"))
        orders.append(counted.withColumn("context", context).join(sums, "context").select(
            "gram", "times", (share / F.col("all")).alias("share"), F.greatest(1 - F.col("shared") / F.col("all"), F.lit(1e-6)).alias("rest")
        ))
        if order > 1:  # a shorter n-gram counts once for every different byte before it
            shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1))
            counted = save(counted.groupBy(shorter.alias("gram")).agg(F.count("*").alias("times")), "grams")
    orders.reverse()
    kept = [order.filter("share > 0").select("gram", "share") for order in orders]
    if any(order.limit(MOST_KEPT + 1).count() > MOST_KEPT for order in reversed(kept)):
        return _chances(orders)
    model = Model()
    for order in kept:
        model.add(order.toPandas())
    return model


def _chances(orders: list[DataFrame]) -> DataFrame:
    """Probability of every longest n-gram, from the shares and rests of all orders, the shortest first."""
    chances = orders[0].select("gram", "times", (F.col("rest") / 256 + F.col("share")).alias("chance"))
    for size, order in enumerate(orders[1:], 1):
        shorter = F.col("gram").bitwiseAND(F.lit((1 << 8 * size) - 1))
        known = sized(chances.select(F.col("gram").alias("shorter"), "chance"))
        chance = F.col("rest") * F.col("chance") + F.col("share")
        chances = save(order.withColumn("shorter", shorter).join(known, "shorter").select("gram", "times", chance.alias("chance")), "chances")
    return chances


def surprise(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """Mean of the negative natural logarithm of the bytes' probabilities in a text column; null for texts without words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        spelled = [plain(value) for value in texts]
        lengths = np.array([len(value) for value in spelled], np.int64)
        # Each n-gram is sorted with the row it comes from, so that equal ones are looked up once.
        row_bits = 63 - 8 * ORDER
        placed = np.sort(grams(spelled) << row_bits | np.repeat(np.arange(len(lengths)), lengths))
        codes, rows = placed >> row_bits, placed & ((1 << row_bits) - 1)
        first = np.flatnonzero(np.diff(codes, prepend=-1))
        each = np.repeat(-np.log(shared.value.probabilities(codes[first])), np.diff(first, append=len(codes)))
        sums = np.bincount(rows, each, len(lengths))
        return pd.Series(np.divide(sums, lengths, out=np.full(len(sums), np.nan), where=lengths > 0)).astype(object).where(lengths > 0, None)

    return score(text)


def joined_surprise(docs: DataFrame, chances: DataFrame, text: str = "text") -> DataFrame:
    """The rows with ``surprise`` in place of the text column, from a table of all their n-grams' probabilities.

    Frequent n-grams are looked up in memory and the others joined, so none of
    those meets many rows.
    """
    total = chances.agg(F.sum("times")).first()[0]
    frequent = chances.filter(F.col("times") >= total / MOST_KEPT).select("gram", "chance").toPandas().sort_values("gram")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["gram"].to_numpy(), -np.log(frequent["chance"].to_numpy())))

    @pandas_udf("length long, known double, others array<long>")
    def look_up(texts: pd.Series) -> pd.DataFrame:
        found = []
        for value in texts:
            codes = grams([plain(value)])
            each = _look_up(*shared.value, codes, np.nan)
            found.append((len(codes), np.nansum(each), codes[np.isnan(each)]))
        return pd.DataFrame(found, columns=["length", "known", "others"])

    rows = docs.select("*", F.monotonically_increasing_id().alias("_row"), look_up(text).alias("_sums")).drop(text)
    looked_up = save(rows, "looked-up")
    others = looked_up.select("_row", F.explode("_sums.others").alias("gram")).join(chances, "gram")
    sums = others.groupBy("_row").agg(F.sum(-F.log("chance")).alias("_others"))
    # Sums may add up in any order; rounded, equal texts get equal values.
    mean = F.round((F.col("_sums.known") + F.coalesce("_others", F.lit(0.0))) / F.col("_sums.length"), 9)
    surprise = F.when(F.col("_sums.length") > 0, mean).alias("surprise")
    return looked_up.join(sums, "_row", "left").select(*[c for c in docs.columns if c != text], surprise)


def measure(text: str | None) -> tuple[int, int, int, int, int]:
    """Words, code points in words, symbols, repeated lines, and words in repeated windows of three words."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    windows = runs(word_hashes(words), 3)
    window, times = np.unique(windows, return_counts=True)
    again, repeated = window[times > 1], np.zeros(len(words), bool)
    if len(again):
        repeated[(np.flatnonzero(np.isin(windows, again))[:, None] + np.arange(3)).ravel()] = True
    lines = [line for line in text.split("\n") if line.strip(_SPACES)]
    spaces, symbols = (sum(map(text.count, which)) for which in (_SPACES, SYMBOLS))
    return len(words), len(text) - spaces, symbols, len(lines) - len(set(lines)), int(repeated.sum())


MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


@pandas_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
def measures(text: pd.Series) -> pd.DataFrame:
    """The numbers of ``measure`` for a text column."""
    return pd.DataFrame([measure(value) for value in text], columns=MEASURES, dtype="int64")


def bands(scored: DataFrame, reach: float, least_width: float) -> DataFrame:
    """Lowest and highest accepted surprise of every language: ``band_of``, ``low`` and ``high``.

    The band spans the middle half of a language's different values, and
    ``reach`` times its width on either side; the width counts as
    ``least_width`` at least.
    """
    values = scored.select("lang", "surprise").distinct()
    middle = values.groupBy("lang").agg(F.percentile_approx("surprise", [0.25, 0.75], 10_000).alias("q"))
    width = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(float(least_width)))
    return middle.select(F.col("lang").alias("band_of"), (F.col("q")[0] - reach * width).alias("low"), (F.col("q")[1] + reach * width).alias("high"))


def judge(
    docs: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
    least_words: int = 50, most_repeated: float = 0.5, reach: float = 2.5, least_width: float = 0.02,
) -> DataFrame:
    """Decide which documents to keep, by plain rules and by their perplexity.

    Returns one row per input row: the key, the numbers of ``measure``,
    ``base_failed`` (fewer than ``least_words`` words, or a larger share than
    ``most_repeated`` of them in repeated windows), ``perplexity`` per byte,
    the lowest and highest accepted one, and ``kept``. The model counts all
    texts. Bands come from the documents that pass the plain rules, exact
    copies counted once; documents without a language have a band of their own. A null or empty text has no words and no perplexity, and
    is not kept. Equal texts of a language get equal verdicts.
    """
    texts = docs.select(F.col(text).alias("text"))
    model = fit(texts)
    named = docs.select(F.col(key).alias("id"), F.col(lang).cast("string").alias("lang"), F.col(text).alias("text"))
    measured = named.select("id", "lang", measures("text").alias("m"), "text")
    if isinstance(model, Model):
        facts = measured.select("id", "lang", "m", surprise(docs, model).alias("surprise"))
    else:
        facts = joined_surprise(measured, model)
    facts = facts.select("id", "lang", "m.*", "surprise")
    failed = (F.col("n_words") < least_words) | (F.col("n_repeat_words") > most_repeated * F.col("n_words"))
    scored = save(facts.withColumn("base_failed", failed), "perplexity")
    limits = save(bands(scored.filter("not base_failed"), reach, least_width), "perplexity-bands")
    inside = F.col("surprise").between(F.col("low"), F.col("high"))
    return scored.join(sized(limits), F.col("lang").eqNullSafe(F.col("band_of")), "left").select(
        F.col("id").alias(key), *MEASURES, "base_failed", F.exp("surprise").alias("perplexity"),
        F.exp("low").alias("lowest"), F.exp("high").alias("highest"), (~F.col("base_failed") & F.coalesce(inside, F.lit(False))).alias("kept"),
    )
