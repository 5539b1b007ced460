"""The n-gram model equals one built with dictionaries, and verdicts tell prose from noise."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from thermolake.llm import perplexity

#: Made-up prose.
PROSE = [
    "The tide came in slowly over the flats while the children gathered shells near the old harbour wall.",
    "Nobody in the village could remember 3 winters as mild as the one that followed the great storm.",
    "She folded the letter, put it back into the drawer, and said nothing about it until the evening.",
]


def plain_model(texts: list[str]):
    """Probability of a byte after its context, from counts in dictionaries."""
    order, start = perplexity.ORDER, b"\n" * (perplexity.ORDER - 1)
    counts = Counter()
    for text in texts:
        data = start + perplexity.plain(text)
        counts.update(data[i : i + order] for i in range(len(data) - order + 1))
    levels = []
    for n in range(order, 0, -1):
        few = Counter(counts.values())
        share = few[1] / (few[1] + 2 * few[2])
        taken = {i: min(i, max(0.0, i - (i + 1) * share * few[i + 1] / few[i])) if few[i] else i / 2 for i in (1, 2, 3)}
        total = Counter()
        for gram, times in counts.items():
            total[gram[:-1]] += times
        least = 2 if n > 2 else 1
        levels.append({g: (c - taken[min(c, 3)]) / total[g[:-1]] for g, c in counts.items() if c >= least})
        counts = Counter(gram[1:] for gram in counts)

    def probability(gram: bytes) -> float:
        result = 1 / 256
        for n, shares in enumerate(reversed(levels), 1):
            part = gram[len(gram) - n :]
            rest = 1 - sum(share for g, share in shares.items() if g[:-1] == part[:-1])
            result = max(rest, 1e-6) * result + shares.get(part, 0.0)
        return result

    return probability


def test_model_equals_dictionaries(spark):
    texts = [*PROSE, PROSE[0], "", None, " \n "]
    model = perplexity.fit(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    probability = plain_model(texts)
    for text in [PROSE[1], "The tide of the 9 zebras"]:
        data = b"\n" * (perplexity.ORDER - 1) + perplexity.plain(text)
        want = [probability(data[i : i + perplexity.ORDER]) for i in range(len(perplexity.plain(text)))]
        np.testing.assert_allclose(model.probabilities(perplexity.grams([perplexity.plain(text)])), want, rtol=1e-4)
    after = np.array([int.from_bytes(b"the " + bytes([b])) for b in range(256)])
    assert model.probabilities(after).sum() == pytest.approx(1, abs=1e-4)


def test_surprise_is_the_mean_over_bytes(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*PROSE, "", None, "ab"])], "id int, text string")
    model = perplexity.fit(docs.select("text"))
    got = [r.s for r in docs.select("id", perplexity.surprise(docs, model).alias("s")).orderBy("id").collect()]
    for text, value in zip([*PROSE, "", None, "ab"], got):
        codes = perplexity.grams([perplexity.plain(text)])
        assert value is None if not len(codes) else value == pytest.approx(-np.log(model.probabilities(codes)).mean())


def test_rare_grams_count_in_a_large_model(spark, monkeypatch):
    """More n-grams than a broadcast may hold give the same perplexities."""
    draw = random.Random(5)
    docs = [(i, made_up_text(draw)) for i in range(30)] + [(30, None), (31, ""), (32, PROSE[0])]
    table = spark.createDataFrame(docs, "doc_id long, text string").selectExpr("*", "'en' AS lang")
    whole = {r.doc_id: (r.perplexity, r.kept) for r in perplexity.judge(table).collect()}
    monkeypatch.setattr(perplexity, "MOST_KEPT", 100)
    found = {r.doc_id: (r.perplexity, r.kept) for r in perplexity.judge(table).collect()}
    assert len(found) == len(docs) and found.keys() == whole.keys()
    for key, (value, kept) in whole.items():
        assert found[key] == (value if value is None else pytest.approx(value, rel=1e-5), kept)


def plain_measure(text: str | None) -> tuple:
    words = (text or "").encode().split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    inside = {i + j for i, w in enumerate(windows) if times[w] > 1 for j in range(3)}
    lines = [line for line in (text or "").split("\n") if line.encode().split()]
    return (
        len(words), sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text or ""),
        sum(line in lines[:i] for i, line in enumerate(lines)), len(inside),
    )


def test_measures_equal_a_plain_count():
    draw = random.Random(2)
    texts = [None, "", " ", "a a a a", "é|é x\n\n\né|é x\r\n"]
    texts += ["".join(draw.choice(["ab", "c", " ", " ", "\n", "\t", "#", "ü"]) for _ in range(draw.randrange(80))) for _ in range(500)]
    assert [perplexity.measure(t) for t in texts] == [plain_measure(t) for t in texts]


def made_up_text(draw: random.Random) -> str:
    words = " ".join(PROSE).split()
    return " ".join(draw.choice(words) for _ in range(80))


def test_noise_goes_and_prose_stays(spark):
    draw = random.Random(4)
    rows = [(i, made_up_text(draw), "en" if i % 2 else None, True) for i in range(200)]
    noise = ["".join(draw.choice("qxzjkvw0#") for _ in range(6)) for _ in range(80)]
    rows += [(1000, " ".join(noise), "en", False), (1001, "too short", "en", False), (1002, "no " * 90, "en", False), (1003, None, None, False)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, low boolean")
    got = {r.doc_id: r for r in perplexity.judge(table).collect()}
    assert len(got) == len(rows)
    wrong = [key for key, _, _, good in rows if got[key].kept != good]
    assert len(wrong) <= 6 and not {1000, 1001, 1002, 1003} & set(wrong)
    assert not got[1000].base_failed and got[1000].perplexity > got[1000].highest
    assert got[1002].base_failed and got[1003].perplexity is None and math.isfinite(got[1].lowest)
    assert perplexity.judge(table.limit(0)).count() == 0
