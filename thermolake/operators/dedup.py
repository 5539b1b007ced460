"""Last-write-wins deduplication.

The latest arrival of each key survives. ``row_number`` over the key, ordered
by arrival descending, lets Spark insert a group limit on both sides of the
shuffle, so repeated keys are cut down before they are exchanged, and a hot
key never gathers more than one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_last(df: DataFrame, keys: Sequence[str], arrival: Sequence[str]) -> DataFrame:
    """One row per key: the one that is greatest in ``arrival`` order."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() for c in arrival])
    return df.withColumn("__rank", F.row_number().over(w)).filter(F.col("__rank") == 1).drop("__rank")
