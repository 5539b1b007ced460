"""Connected components of a link table, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.llm.tables import save


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every item to its smallest neighbour."""
    both = links.select(F.col("hi").alias("at"), F.col("lo").alias("to")).union(links.select("lo", "hi"))
    least = both.groupBy("at").agg(F.min("to").alias("least"))
    return both.filter("to > at").join(least, "at").select(F.col("to").alias("hi"), F.least("at", "least").alias("lo")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every item and its smaller neighbours to the smallest of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").filter("lo > least").select(F.col("lo").alias("hi"), F.col("least").alias("lo"))
    return moved.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every linked item.

    ``links`` has the columns ``a`` and ``b``; order, repeats and links to
    itself don't matter, and rows with a null are ignored. Returns ``id`` and
    ``component``; items without links to others are absent. Each round is
    saved, and the number of rounds grows with the logarithm of the longest
    chain.
    """
    state = save(
        links.filter("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(), "links"
    )
    before = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
        state = save(_small_star(_large_star(state)), "links")
    roots = state.select(F.col("lo").alias("id")).distinct()
    return state.select(F.col("hi").alias("id"), F.col("lo").alias("component")).union(roots.select("id", "id"))
