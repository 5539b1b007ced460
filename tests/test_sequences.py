"""Ordered scans split by day: results equal a plain in-memory scan, across chunk boundaries."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal
from thermolake.plans import quality
from thermolake.schema import MEASURES, READING_SCHEMA


def made_up_readings(spark, seed=3):
    # Made-up readings: a frozen living-room temperature over two days, CO2 peaks
    # around midnight, missing quarter hours and nulls.
    rng = random.Random(seed)
    out = []
    start = dt.datetime(2024, 3, 1, 20, 0)
    for home, n in [("hm-busy", 400), ("hm-calm", 60), ("hm-one", 1)]:
        t = start
        for i in range(n):
            t += dt.timedelta(minutes=rng.choice([5, 15, 15, 15, 45]))
            vals = {m: Decimal(rng.randint(1000, 3000)) / 100 for m in MEASURES}
            if home == "hm-busy" and 50 <= i < 250:
                vals["temperature_salon"] = Decimal("19.50")
            if home == "hm-busy" and i == 120:
                vals["temperature_salon"] = None
            vals["air_salon"] = Decimal(1600 if (i // 7) % 2 == 0 else 900)
            if i % 37 == 5:
                vals["air_salon"] = None
            out.append((home, t, *[vals[m] for m in MEASURES]))
    return spark.createDataFrame(out, READING_SCHEMA), out


def model_runs(records, min_rows):
    res = []
    by_home = {}
    for r in records:
        by_home.setdefault(r[0], []).append(r)
    for home, rs in by_home.items():
        rs.sort(key=lambda r: r[1])
        for j, m in enumerate(MEASURES):
            run = []
            for r in rs + [None]:
                v = None if r is None else r[2 + j]
                if run and (v is None or v != run[-1][2 + j]):
                    if len(run) >= min_rows:
                        res.append((home, m, run[0][1], run[-1][1], run[0][2 + j], len(run)))
                    run = []
                if v is not None:
                    run.append(r)
    return sorted(res)


def test_stuck_runs_cross_days(spark):
    df, records = made_up_readings(spark)
    got = sorted(tuple(r) for r in quality.stuck_sensor_runs(df, min_rows=24).collect())
    assert got == model_runs(records, 24)
    assert len(got) == 2


def test_gaps_and_episodes_cross_days(spark):
    df, records = made_up_readings(spark)
    rs = sorted(records, key=lambda r: (r[0], r[1]))
    gaps, episodes, cur = [], [], None
    for a, b in zip(rs, rs[1:]):
        if a[0] == b[0] and (b[1] - a[1]) > dt.timedelta(minutes=15):
            gaps.append((a[0], a[1], b[1], int((b[1] - a[1]).total_seconds())))
    prev = None
    for r in rs:
        high = r[4] is not None and r[4] >= 1500
        cont = prev is not None and prev[0] == r[0] and prev_high and (r[1] - prev[1]) <= dt.timedelta(minutes=15)
        if high and cont:
            cur[2], cur[3], cur[4] = r[1], cur[3] + 1, max(cur[4], r[4])
        elif high:
            cur = [r[0], r[1], r[1], 1, r[4]]
            episodes.append(cur)
        prev, prev_high = r, high
    assert sorted(tuple(r) for r in quality.cadence_gaps(df).collect()) == sorted(gaps)
    assert sorted(tuple(r) for r in quality.co2_episodes(df).collect()) == sorted(tuple(e) for e in episodes)


def test_short_runs_with_frequent_repeats(spark):
    # made-up readings drawn from three levels, so runs of every length occur
    rng = random.Random(11)
    out = []
    t = dt.datetime(2024, 5, 1, 22, 0)
    for i in range(300):
        t += dt.timedelta(minutes=rng.choice([15, 15, 60, 180]))
        vals = {m: (None if rng.random() < 0.05 else Decimal(rng.choice([20, 21, 22]))) for m in MEASURES}
        out.append(("hm-r" + str(i % 2), t, *[vals[m] for m in MEASURES]))
    df = spark.createDataFrame(out, READING_SCHEMA)
    for min_rows in (2, 3):
        got = sorted(tuple(r) for r in quality.stuck_sensor_runs(df, min_rows=min_rows).collect())
        assert got == model_runs(out, min_rows)
        assert got
