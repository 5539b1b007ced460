"""Readings on a regular grid: one row per home and quarter hour, short gaps filled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.operators import sequences
from thermolake.schema import HOME, MEASURES, TS

SLOT_MINUTES = 15


def slot_of(time: str) -> F.Column:
    """Start of the quarter hour of the clock that a time lies in."""
    return F.expr(
        f"CAST(date_trunc('hour', `{time}`) AS timestamp_ntz) + make_dt_interval(0, 0, minute(`{time}`) div {SLOT_MINUTES} * {SLOT_MINUTES})"
    )


def regular_readings(readings: DataFrame, most_empty: int = 4, places: int = 6) -> DataFrame:
    """Means per home and quarter hour, with up to ``most_empty`` empty quarter hours between two others filled in.

    ``readings`` counts a slot's rows. A filled slot has none, and its measures
    lie on the straight line between the means before and after it. Means are
    carried as exact sums and counts, and only the result is rounded.
    """
    sums = [F.sum(m).cast("decimal(30,15)").alias(f"s_{m}") for m in MEASURES]
    counts = [F.count(m).alias(f"n_{m}") for m in MEASURES]
    slots = readings.groupBy(HOME, slot_of(TS).alias("slot")).agg(F.count(F.lit(1)).alias("readings"), *sums, *counts)
    carried = [f"{kind}_{m}" for m in MEASURES for kind in "sn"]
    pairs = sequences.with_previous(slots, [HOME], "slot", carried)
    # Steps from the slot before to this one; slots in between are dealt from this one backwards.
    steps = f"CAST(timestampdiff(MINUTE, prev_slot, slot) div {SLOT_MINUTES} AS int)"
    back = f"CASE WHEN {steps} <= {most_empty + 1} THEN sequence(0, {steps} - 1) ELSE array(0) END"
    dealt = pairs.selectExpr("*", f"{steps} AS steps", f"explode({back}) AS back")

    def value(m: str) -> str:
        own = f"s_{m} / CAST(n_{m} AS decimal(6,0))"
        ahead, behind = f"CAST(prev_n_{m} * (steps - back) AS decimal(6,0))", f"CAST(n_{m} * back AS decimal(6,0))"
        line = f"(s_{m} * {ahead} + prev_s_{m} * {behind}) / CAST(n_{m} * prev_n_{m} * steps AS decimal(12,0))"
        exact = f"CASE WHEN n_{m} = 0 THEN NULL WHEN back = 0 THEN {own} WHEN prev_n_{m} > 0 THEN {line} END"
        return f"CAST(round({exact}, {places}) AS double) AS {m}"

    return dealt.selectExpr(
        HOME, f"slot - make_dt_interval(0, 0, back * {SLOT_MINUTES}) AS slot",
        "CASE WHEN back = 0 THEN readings ELSE 0L END AS readings", *[value(m) for m in MEASURES],
    )
