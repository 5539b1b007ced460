"""Saved intermediate tables and size-checked joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.session import fresh_dir

#: Largest table, in rows, that a join may broadcast.
BROADCAST_ROWS = 1_000_000


def save(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the session's shared folder and read it back.

    This cuts the lineage: the result survives lost executors and is read,
    not computed again, by every later step.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sized(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved table for broadcast if it has at most ``rows`` rows.

    A larger table is returned as it is, and Spark joins it by a shuffle. The
    table should hold a few numbers or short strings per row.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table
