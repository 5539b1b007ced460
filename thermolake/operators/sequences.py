"""Ordered scans within a key (previous row, runs, islands) that scale past one hot key.

A window ``PARTITION BY home ORDER BY ts`` sends a whole home to one task; a
home that holds a third of the table would then be a third of the job in one
task. Instead rows are cut into chunks (by default the calendar day of the
order column) and every window is partitioned by (key, chunk):

* the previous row of a chunk's first row is the last row of the key's
  previous chunk, taken from a table with one row per chunk;
* run numbers are local running counts plus the count of run starts in all
  earlier chunks, again from the per-chunk table.

The per-chunk tables are small (one row per key and day), and joining them
back on the window's own partitioning keys shuffles only the small side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = "__chunk"


def day_chunk(order: str) -> Column:
    return F.to_date(F.col(order))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` for ``order`` and each of ``cols``: the values of the previous row by ``order`` within ``keys``.

    The first row of each key gets nulls. Leaves a ``__chunk`` column.
    """
    keys = list(keys)
    names = [order, *cols]
    staged = df.withColumn(CHUNK, chunk if chunk is not None else day_chunk(order))
    w = Window.partitionBy(*keys, CHUNK).orderBy(order)
    local = staged.select(
        "*",
        F.row_number().over(w).alias("__pos"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in names],
    )
    tails = staged.groupBy(*keys, CHUNK).agg(F.max_by(F.struct(*names), F.col(order)).alias("__last"))
    prev_tail = tails.select(
        *keys, CHUNK, F.lag("__last").over(Window.partitionBy(*keys).orderBy(CHUNK)).alias("__prev_tail")
    )
    joined = local.join(prev_tail, [*keys, CHUNK], "left")
    first = F.col("__pos") == 1
    out = joined.select(
        *[c for c in local.columns if c not in {f"prev_{n}" for n in names} and c != "__pos"],
        *[
            F.when(first, F.col("__prev_tail").getField(n)).otherwise(F.col(f"prev_{n}")).alias(f"prev_{n}")
            for n in names
        ],
    )
    return out


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    cols: Sequence[str],
    chunk: Column | None = None,
) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each of ``cols``: the values of the rows before and after by ``order``.

    Chunk edges take their neighbours from a table with the first and last row
    of every chunk. Leaves a ``__chunk`` column.
    """
    keys = list(keys)
    cols = list(cols)
    staged = df.withColumn(CHUNK, chunk if chunk is not None else day_chunk(order))
    w = Window.partitionBy(*keys, CHUNK).orderBy(order)
    local = staged.select(
        "*",
        F.lag(order).over(w).alias("__prev_order"),
        F.lead(order).over(w).alias("__next_order"),
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        *[F.lead(c).over(w).alias(f"next_{c}") for c in cols],
    )
    ends = staged.groupBy(*keys, CHUNK).agg(
        F.min_by(F.struct(*cols), F.col(order)).alias("__first"),
        F.max_by(F.struct(*cols), F.col(order)).alias("__last"),
    )
    wc = Window.partitionBy(*keys).orderBy(CHUNK)
    edges = ends.select(
        *keys, CHUNK, F.lag("__last").over(wc).alias("__prev_last"), F.lead("__first").over(wc).alias("__next_first")
    )
    joined = local.join(edges, [*keys, CHUNK], "left")
    first, last = F.col("__prev_order").isNull(), F.col("__next_order").isNull()
    added = {f"prev_{c}" for c in cols} | {f"next_{c}" for c in cols} | {"__prev_order", "__next_order"}
    return joined.select(
        *[c for c in local.columns if c not in added],
        *[F.when(first, F.col("__prev_last").getField(c)).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}") for c in cols],
        *[F.when(last, F.col("__next_first").getField(c)).otherwise(F.col(f"next_{c}")).alias(f"next_{c}") for c in cols],
    )


def with_run_id(df: DataFrame, keys: Sequence[str], order: str, start: str) -> DataFrame:
    """Add ``run_id``: the number of rows with ``start`` true up to and including this row, within ``keys``.

    Expects the ``__chunk`` column left by :func:`with_previous`.
    """
    keys = list(keys)
    flag = F.col(start).cast("int")
    w = Window.partitionBy(*keys, CHUNK).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    local = df.withColumn("__local_run", F.sum(flag).over(w))
    totals = df.groupBy(*keys, CHUNK).agg(F.sum(flag).alias("__starts"))
    before = totals.select(
        *keys,
        CHUNK,
        F.coalesce(
            F.sum("__starts").over(
                Window.partitionBy(*keys).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__starts_before"),
    )
    return (
        local.join(before, [*keys, CHUNK], "left")
        .withColumn("run_id", (F.col("__starts_before") + F.col("__local_run")).cast("bigint"))
        .drop("__local_run", "__starts_before")
    )


def gaps(df: DataFrame, keys: Sequence[str], order: str, longer_than_seconds: int) -> DataFrame:
    """Consecutive pairs within ``keys`` whose ``order`` values are more than the limit apart."""
    prev = with_previous(df.select(*keys, order), keys, order, [])
    seconds = F.timestamp_diff("SECOND", F.col(f"prev_{order}"), F.col(order))
    micros = F.timestamp_diff("MICROSECOND", F.col(f"prev_{order}"), F.col(order))
    return prev.filter(micros > F.lit(longer_than_seconds * 1_000_000)).select(
        *keys,
        F.col(f"prev_{order}").alias("gap_start"),
        F.col(order).alias("gap_end"),
        seconds.cast("bigint").alias("gap_seconds"),
    )
