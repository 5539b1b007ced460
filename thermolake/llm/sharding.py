"""Assign rows to shards by jump consistent hashing of a stable key.

The shard depends on the key and the number of shards alone. When a shard is
appended, a row either stays or moves into the new shard, and no table of
shards is kept.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.window import Window

#: Rows of a shard are numbered in this many independent groups.
SLOT_GROUPS = 1024


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard from 0 to ``shards`` - 1 of each unsigned 64-bit key."""
    state = keys.astype(np.uint64)
    shard = np.zeros(len(state), np.int64)
    ahead = np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        shard[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1.0)
        ahead[moving] = ((shard[moving] + 1) * step).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key of any type; null is a key like any other."""

    @pandas_udf("int")
    def place(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump(hashes.to_numpy(np.int64).view(np.uint64), shards).astype(np.int32))

    return place(F.xxhash64(key))


def assign(docs: DataFrame, key: str = "doc_id", shards: int = 8) -> DataFrame:
    """Add ``shard`` and ``slot`` to every row; slots count from 0 in each shard without gaps.

    A shard's rows are dealt to groups by the key's hash and numbered within
    them, so no task sorts a whole shard. Rows with one key lie in one shard,
    next to each other. Columns of these names are replaced.
    """
    placed = docs.withColumn("shard", shard_of(F.col(key), shards)).withColumn(
        "_group", F.pmod(F.xxhash64(F.lit(1), F.col(key)), F.lit(SLOT_GROUPS))
    )
    # At most shards * SLOT_GROUPS rows.
    sizes = placed.groupBy("shard", "_group").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("_group")) - F.col("count")
    offsets = sizes.select("shard", "_group", before.alias("_before"))
    number = F.row_number().over(Window.partitionBy("shard", "_group").orderBy(key)) - 1
    return (
        placed.withColumn("_number", number)
        .join(F.broadcast(offsets), ["shard", "_group"])
        .withColumn("slot", F.col("_before") + F.col("_number"))
        .select(*[c for c in docs.columns if c not in ("shard", "slot")], "shard", "slot")
    )
