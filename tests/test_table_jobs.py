"""Regular slots, backfill, salvage, forecast and exact correlations over made-up readings."""

from __future__ import annotations

import datetime as dt
import json
import math
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from conftest import rows

from thermolake.operators import cleaning
from thermolake.plans import forecast
from thermolake.plans.backfill import backfill
from thermolake.plans.regular import regular_readings
from thermolake.schema import MEASURES, READING_SCHEMA
from thermolake.sources.tables import read_table

START = dt.datetime(2024, 3, 1)
QUARTER = dt.timedelta(minutes=15)


def table(spark, readings: list[tuple]):
    """Readings (home, time, value), with the value, or a list of 12, for the measures."""
    full = [(h, t, *(v if isinstance(v, list) else [v] * 12)) for h, t, v in readings]
    return spark.createDataFrame([(h, t, *[None if x is None else Decimal(str(x)) for x in v]) for h, t, *v in full], READING_SCHEMA)


def test_slots_equal_exact_fractions(spark):
    draw = random.Random(4)
    times = {(h, START + dt.timedelta(seconds=draw.randrange(3 * 86_400))) for h in "ab" for _ in range(200)}
    readings = [(h, t, draw.choice([None, round(draw.uniform(-30, 30), 2)])) for h, t in times]
    slots: dict[tuple, list] = {}
    for home, time, value in readings:
        slots.setdefault((home, time - (time - START) % QUARTER), []).append(value)
    means = {}
    for key, values in slots.items():
        known = [Fraction(str(v)) for v in values if v is not None]
        means[key] = sum(known) / len(known) if known else None
    want = {key: (len(slots[key]), means[key]) for key in slots}
    for home, slot in slots:
        following = min((s for h, s in slots if h == home and s > slot), default=slot)
        steps = (following - slot) // QUARTER
        for i in range(1, steps if steps <= 5 else 0):
            a, b = means[home, slot], means[home, following]
            want[home, slot + i * QUARTER] = (0, None if a is None or b is None else a + (b - a) * i / steps)

    def rounded(value: Fraction | None) -> float | None:
        if value is None:
            return None
        exact = Decimal(abs(value).numerator * 10**6) / Decimal(value.denominator)
        return float(exact.quantize(Decimal(1), ROUND_HALF_UP).scaleb(-6)) * (1 if value >= 0 else -1)

    got = {(r.home, r.slot): (r.readings, r.air_salon) for r in regular_readings(table(spark, readings)).collect()}
    assert got == {key: (n, rounded(value)) for key, (n, value) in want.items()}


def test_salvage_prefers_complete_lines(spark, odd):
    def line(hour: int, **changed) -> str:
        return json.dumps({"home": "h", "timestamp": f"2024-03-01 {hour:02d}:00:00", **{m: "1" for m in MEASURES}, **changed})

    nothing = {m: "ERR" for m in MEASURES}
    texts = [line(1), line(1, air_salon="2", air_bureau=""), line(2, air_salon=""), line(2, air_salon="x", air_bureau="3"), line(3, **nothing), "{"]
    lines = spark.createDataFrame([(0, "f.txt", i, t) for i, t in enumerate(texts)], "partition int, file_name string, line_no int, line string")
    got = {r.timestamp.hour: (r.complete, r.air_salon, r.air_bureau) for r in cleaning.salvage_raw_lines(lines).collect()}
    assert got == {1: (True, 1, 1), 2: (False, None, 3)}
    raw = read_table(spark, odd, "raw_lines")
    assert rows(cleaning.salvage_raw_lines(raw).filter("complete").drop("complete")) == rows(cleaning.clean_raw_lines(raw))


def made_up_days(days: int) -> list[tuple]:
    """A room that warms and cools with the day, measured with noise."""
    draw, out = random.Random(6), []
    for i in range(days * 96):
        warm = 21 + 4 * math.sin(i / 96 * 2 * math.pi)
        out.append(("a", START + i * QUARTER, round(warm + draw.gauss(0, 0.3), 2) if draw.random() > 0.02 else None))
    return out


def test_forecast_beats_repeating_and_never_looks_ahead(spark):
    readings = made_up_days(20) + [("empty", START, None), *[("short", START + i * QUARTER, 19) for i in range(5)]]
    got = {(r.home, r.timestamp): r.predicted for r in forecast.heat_forecast(table(spark, readings)).collect()}
    wanted = readings[: 20 * 96][-(20 * 96 // 5) :]
    assert set(got) == {(h, t) for h, t, _ in wanted} | {("short", START + 4 * QUARTER)}
    assert all(math.isfinite(v) for v in got.values())
    known = {t: v for _, t, v in readings[: 20 * 96] if v is not None}
    pairs = [(got["a", t], v, known[t - 4 * QUARTER]) for _, t, v in wanted if v is not None and t - 4 * QUARTER in known]
    assert sum(abs(p - v) for p, v, _ in pairs) < 0.7 * sum(abs(old - v) for _, v, old in pairs)
    at = wanted[100][1]
    changed = [(h, t, -15 if (h, t) == ("a", at) else v) for h, t, v in readings]
    after = {(r.home, r.timestamp): r.predicted for r in forecast.heat_forecast(table(spark, changed)).collect()}
    moved = sorted(t for (h, t), v in after.items() if abs(v - got[h, t]) > 1e-9)
    assert moved and moved[0] == at + 4 * QUARTER
