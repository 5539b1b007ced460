"""Approximate queries stay within their stated error bounds of the exact answers."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from thermolake import jobs
from thermolake.operators import cleaning
from thermolake.plans import approximate, diagnostics
from thermolake.schema import MEASURES
from thermolake.sources.tables import read_table


def test_distinct_readings_within_six_percent(spark, odd):
    msgs = read_table(spark, odd, "topic_messages")
    exact = Counter(r.home for r in cleaning.clean_messages(msgs).collect())
    for r in approximate.distinct_readings(msgs).collect():
        assert abs(r.estimate - exact[r.home]) <= 0.06 * exact[r.home]


def test_heavy_keys_bounds(spark, odd):
    msgs = read_table(spark, odd, "topic_messages")
    keys = [r.key for r in msgs.collect() if r.key is not None]
    n, exact = len(keys), Counter(keys)
    got = {r.key: r.estimate for r in approximate.heavy_keys(msgs).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(v - exact[k]) <= 0.001 * n for k, v in got.items())


def _quantile_ok(values, v, q):
    n = len(values)
    return v in values and sum(x < v for x in values) / n <= q + 0.01 and sum(x <= v for x in values) / n >= q - 0.01


def test_monthly_quantiles_bounds(spark, small):
    readings = read_table(spark, small, "sensor_data").collect()
    groups = {}
    for r in readings:
        for m in MEASURES:
            if r[m] is not None:
                groups.setdefault((r.home, r.timestamp.month, m), []).append(r[m])
    for r in approximate.monthly_quantiles(read_table(spark, small, "sensor_data")).collect():
        vals = groups.get((r.home, r.month, r.measure))
        if vals:
            assert _quantile_ok(vals, r.q50, 0.5) and _quantile_ok(vals, r.q90, 0.9) and _quantile_ok(vals, r.q99, 0.99)


def test_lateness_quantiles_bounds(spark, small):
    msgs = read_table(spark, small, "topic_messages")
    per = {}
    for r in diagnostics.lateness(msgs).collect():
        per.setdefault(r.partition, []).append(r.lateness_seconds)
    for r in approximate.lateness_quantiles(msgs).collect():
        assert _quantile_ok(per[r.partition], r.p50, 0.5) and _quantile_ok(per[r.partition], r.p95, 0.95)


def test_approx_percent_rank_close_and_monotone(spark, odd):
    exact = {(r.home, r.timestamp): r.pct for r in jobs.global_percent_rank(spark, odd).collect()}
    approx = jobs.approx_global_percent_rank(spark, odd).collect()
    assert all(abs(r.pct_approx - exact[(r.home, r.timestamp)]) <= 0.005 for r in approx)
    ordered = sorted((r.d, r.pct_approx) for r in approx if r.d is not None)
    assert all(a[1] <= b[1] for a, b in zip(ordered, ordered[1:]))


def test_approx_band_contrast_has_admissible_cutoffs(spark, odd):
    from decimal import ROUND_HALF_UP, Decimal

    readings = read_table(spark, odd, "sensor_data")
    rows = [
        (
            None if r.temperature_bureau is None or r.temperature_salon is None else r.temperature_bureau - r.temperature_salon,
            None if r.humidity_bureau is None or r.humidity_salon is None else r.humidity_bureau - r.humidity_salon,
        )
        for r in readings.collect()
    ]
    n = len(rows)
    values = sorted({d for d, _ in rows if d is not None})

    def mean(hs):
        hs = [h for h in hs if h is not None]
        return None if not hs else float((sum(hs) / len(hs)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))

    lows, highs = [], []
    for c in values:
        le = sum(1 for d, _ in rows if d is not None and d <= c) / n
        lt = sum(1 for d, _ in rows if d is not None and d < c) / n
        if abs(le - 0.2) <= 0.01:
            lows.append(mean([h for d, h in rows if d is not None and d <= c]))
        if abs(lt - 0.9) <= 0.01:
            highs.append(mean([h for d, h in rows if d is None or d >= c]))
    got = approximate.rank_band_contrast(readings).collect()[0]
    assert lows and highs
    assert any(abs(got.low_band_mean - v) <= 0.005 for v in lows)
    assert any(abs(got.high_band_mean - v) <= 0.005 for v in highs)


def test_small_distinct_counts_are_exact(spark):
    """Made-up messages: 2,000 homes with 16 readings each, sent twice."""
    measures = ", ".join(f'"{m}": 1' for m in MEASURES)
    value = F.format_string(f'{{"home": "h%d", "timestamp": "2023-01-01 %02d:00:00", {measures}}}', F.col("id") % 2000, F.floor(F.col("id") / 2000) % 16)
    msgs = spark.range(64_000).select(
        F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("k").alias("key"), value.alias("value"), F.lit(None).cast("timestamp").alias("published_at")
    )
    assert [r.estimate for r in approximate.distinct_readings(msgs).collect()] == [16] * 2000


def test_band_contrast_leaves_out_ties_that_overfill_a_band(spark):
    """Made-up readings: 19.5% of the differences are 0, and 3% share the value at the 20% mark."""
    rows = spark.range(1000).select(
        F.when(F.col("id") < 195, 0).when(F.col("id") < 225, 1).otherwise(F.col("id")).cast("decimal(28,15)").alias("temperature_bureau"),
        F.when(F.col("id").between(195, 224), 100).otherwise(0).cast("decimal(28,15)").alias("humidity_bureau"),
        *[F.lit(0).cast("decimal(28,15)").alias(c) for c in ("temperature_salon", "humidity_salon")],
    )
    assert tuple(approximate.rank_band_contrast(rows).first()) == (0.0, 0.0)
