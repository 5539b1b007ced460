"""Sequence checks within each home: cadence gaps, CO2 episodes and frozen sensors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.operators import sequences
from thermolake.schema import HOME, MEASURES, TS


def cadence_gaps(readings: DataFrame, cadence_minutes: int = 15) -> DataFrame:
    """Every pair of consecutive readings of a home more than the cadence apart."""
    return sequences.gaps(readings, [HOME], TS, cadence_minutes * 60)


def co2_episodes(
    readings: DataFrame, measure: str = "air_salon", threshold: str | Decimal = "1500", max_gap_minutes: int = 15
) -> DataFrame:
    """Maximal stretches of consecutive readings at or above the threshold, each within the gap of the last.

    A null, a lower value or a longer gap ends an episode.
    """
    high = F.col(measure) >= F.lit(Decimal(str(threshold)))
    staged = readings.select(HOME, TS, measure).withColumn("__high", F.coalesce(high, F.lit(False)))
    prev = sequences.with_previous(staged, [HOME], TS, ["__high"])
    close = F.timestamp_diff("MICROSECOND", F.col(f"prev_{TS}"), F.col(TS)) <= F.lit(max_gap_minutes * 60 * 1_000_000)
    continues = F.coalesce(F.col("prev___high") & close, F.lit(False))
    flagged = prev.withColumn("__start", F.col("__high") & ~continues)
    runs = sequences.with_run_id(flagged, [HOME], TS, "__start")
    return (
        runs.filter("__high")
        .groupBy(HOME, "run_id")
        .agg(
            F.min(TS).alias("start_ts"),
            F.max(TS).alias("end_ts"),
            F.count(F.lit(1)).alias("readings"),
            F.max(measure).alias("peak"),
        )
        .drop("run_id")
    )


def stuck_sensor_runs(readings: DataFrame, min_rows: int = 24) -> DataFrame:
    """Runs of one exact non-null value repeated over at least ``min_rows`` consecutive readings of a measure.

    Each measure's previous and next values come from one pass over the wide
    rows. Only values equal to a neighbour can belong to a run of two or more,
    so only those are turned into (home, measure) rows and numbered. A run
    starts where the value differs from the previous reading, judged on the
    full sequence.
    """
    wide = sequences.with_neighbours(readings.select(HOME, TS, *MEASURES), [HOME], TS, MEASURES)
    entries = []
    for m in MEASURES:
        v, prev, nxt = F.col(m), F.col(f"prev_{m}"), F.col(f"next_{m}")
        repeated = v.isNotNull() & (F.coalesce(v == prev, F.lit(False)) | F.coalesce(v == nxt, F.lit(False)))
        start = ~F.coalesce(v == prev, F.lit(False))
        entries.append(
            F.when(repeated, F.struct(F.lit(m).alias("measure"), v.alias("value"), start.alias("__start")))
        )
    long = (
        wide.select(HOME, TS, sequences.CHUNK, F.explode(F.array(*entries)).alias("__m"))
        .filter(F.col("__m").isNotNull())
        .select(HOME, TS, sequences.CHUNK, "__m.measure", "__m.value", "__m.__start")
    )
    runs = sequences.with_run_id(long, [HOME, "measure"], TS, "__start")
    return (
        runs.groupBy(HOME, "measure", "run_id")
        .agg(
            F.min(TS).alias("run_start"),
            F.max(TS).alias("run_end"),
            F.first("value").alias("value"),
            F.count(F.lit(1)).alias("rows"),
        )
        .filter(F.col("rows") >= min_rows)
        .select(HOME, "measure", "run_start", "run_end", "value", "rows")
    )


# Reference SQL (DuckDB) for the sequence checks, over the table registered as sensor_data.

CADENCE_GAPS_SQL = """
SELECT home, prev AS gap_start, "timestamp" AS gap_end,
       CAST((epoch_us("timestamp") - epoch_us(prev)) // 1000000 AS BIGINT) AS gap_seconds
FROM (SELECT home, "timestamp", lag("timestamp") OVER (PARTITION BY home ORDER BY "timestamp") AS prev FROM sensor_data)
WHERE prev IS NOT NULL AND epoch_us("timestamp") - epoch_us(prev) > 900000000"""

CO2_EPISODES_SQL = """
WITH s AS (
  SELECT home, "timestamp" AS ts, air_salon, coalesce(air_salon >= 1500, false) AS high,
         lag(coalesce(air_salon >= 1500, false)) OVER w AS prev_high, lag("timestamp") OVER w AS prev_ts
  FROM sensor_data WINDOW w AS (PARTITION BY home ORDER BY "timestamp")),
f AS (SELECT *, high AND NOT coalesce(prev_high AND epoch_us(ts) - epoch_us(prev_ts) <= 900000000, false) AS start FROM s),
g AS (SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END) OVER (PARTITION BY home ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run_id FROM f)
SELECT home, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS readings, max(air_salon) AS peak
FROM g WHERE high GROUP BY home, run_id"""

STUCK_SENSOR_RUNS_SQL = (
    "WITH l AS (\n"
    + "\nUNION ALL\n".join(
        f"""SELECT home, "timestamp" AS ts, '{m}' AS measure, {m} AS value FROM sensor_data""" for m in MEASURES
    )
    + """),
s AS (SELECT *, lag(value) OVER (PARTITION BY home, measure ORDER BY ts) AS prev FROM l),
f AS (SELECT *, value IS NOT NULL AND NOT coalesce(prev = value, false) AS start FROM s),
g AS (SELECT *, sum(CASE WHEN start THEN 1 ELSE 0 END) OVER (PARTITION BY home, measure ORDER BY ts ROWS UNBOUNDED PRECEDING) AS run_id FROM f)
SELECT home, measure, min(ts) AS run_start, max(ts) AS run_end, min(value) AS value, count(*) AS rows
FROM g WHERE value IS NOT NULL GROUP BY home, measure, run_id HAVING count(*) >= 24"""
)
