"""Mix documents from several sources to target weights, without sorting them.

Each source gets a budget of words. Whole copies of a source are taken while
the budget allows, and the rest of the budget is spent on the documents whose
hash lies below a threshold. The threshold comes from histograms of words by
source and hash bucket: the bucket in which the budget runs out is split into
finer buckets until it holds one hash. Only DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from thermolake.llm.tables import save, sized
from thermolake.llm.words import WORD_PATTERN

#: Hashes have 60 bits, and each histogram resolves 10 more of them.
HASH_BITS = 60
LEVEL_BITS = 10


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit(WORD_PATTERN)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Word budget of every source.

    ``sizes`` has one row per source: ``source`` and ``source_size``. Sources
    in code point order, null last, take the weights in turn. Together they
    get ``share`` times all words. No source gets more than ``max_repeats``
    times its own size; what it can't use goes to the others by weight.
    The sources, one row each, are ranked in one task.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    ranked = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn.cast("int")))
    ranked = ranked.withColumn("most", F.col("source_size") * F.lit(float(max_repeats)))
    # In order of most/weight, a source is full if an even split of what the earlier ones leave exceeds its limit.
    filling = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    later = filling.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    per_weight = (
        F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    ) / F.sum("weight").over(later)
    level = ranked.withColumn("level", per_weight).withColumn("open", F.col("level") * F.col("weight") < F.col("most"))
    # Levels rise while sources fill up, so the first open source has the final level.
    final = F.min_by(F.when(F.col("open"), F.col("level")), F.when(F.col("open"), F.col("most") / F.col("weight"))).over(everything)
    target = F.least("most", F.coalesce(final * F.col("weight"), F.col("most")))
    return level.select("source", "source_size", target.alias("target"))


def hash_thresholds(units: DataFrame, budgets: DataFrame) -> DataFrame:
    """For every source, full copies to take and the hash below which one more copy is taken.

    ``units`` has ``source``, ``hash`` (60 bits) and ``size``; ``budgets`` has
    ``source``, ``source_size`` and ``target``. Rows with equal hashes are
    taken together, so a source misses its target by at most half the size of
    such a group.
    """
    copies = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    state = save(
        budgets.select(
            "source", "source_size", "target", copies.cast("long").alias("copies"),
            (F.col("target") - copies * F.col("source_size")).alias("need"),
            F.lit(0).cast("long").alias("prefix"), F.lit(0).cast("long").alias("below"), F.lit(False).alias("done"),
        ),
        "mix-budgets",
    )
    for used in range(0, HASH_BITS, LEVEL_BITS):
        if state.filter("not done").isEmpty():
            break
        boundary = state.filter("not done").select(F.col("source").alias("s"), "prefix", "need")
        inside = units.join(
            sized(boundary),
            F.col("source").eqNullSafe(F.col("s")) & (F.shiftright("hash", HASH_BITS - used) == F.col("prefix")),
        )
        bucket = F.shiftright("hash", HASH_BITS - used - LEVEL_BITS)
        histogram = inside.groupBy("s", "need", bucket.alias("bucket")).agg(
            F.sum("size").alias("words"), F.min("hash").alias("low"), F.max("hash").alias("high")
        )
        running = F.sum("words").over(Window.partitionBy("s").orderBy("bucket"))
        crossing = (
            histogram.withColumn("before", running - F.col("words"))
            .filter((F.col("before") <= F.col("need")) & (F.col("need") < F.col("before") + F.col("words")))
            .select(F.col("s"), "bucket", "words", "low", "high", F.col("before").alias("passed"))
        )
        rest = F.col("need") - F.col("passed")
        single = F.col("low") == F.col("high")
        found = F.col("bucket").isNotNull()
        # A source whose need is met exactly, or that has no words, has no crossing bucket and keeps its threshold.
        state = save(
            state.join(sized(save(crossing, "mix-crossing")), F.col("source").eqNullSafe(F.col("s")), "left").select(
                "source", "source_size", "target", "copies",
                F.when(found, rest).otherwise(F.col("need")).alias("need"),
                F.coalesce("bucket", "prefix").alias("prefix"),
                F.when(found & single, F.col("low") + (rest * 2 >= F.col("words")).cast("long"))
                .when(found, F.col("low")).otherwise(F.col("below")).alias("below"),
                (F.col("done") | ~found | single).alias("done"),
            ),
            "mix-state",
        )
    return state.select("source", "source_size", "target", "copies", "below")


def mix(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: Sequence[float] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2,
) -> DataFrame:
    """Add to every row how often the mix takes it, and why.

    New columns are ``size`` (words), ``source_size``, ``target`` (the
    source's words and budget) and ``times`` (0 to ``max_repeats``); columns
    of these names are replaced. A null text has size 0, a null source is a
    source of its own, and rows that share a key and source share their fate.
    Equal input gives an equal mix in any order and partitioning.
    """
    added = ["size", "source_size", "target", "times"]
    hashed = F.shiftrightunsigned(F.xxhash64(F.col(key)), 64 - HASH_BITS)
    units = save(docs.select(F.col(source).alias("source"), word_count(text).alias("size"), hashed.alias("hash")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("source_size"))
    cuts = hash_thresholds(units, source_targets(sizes, weights, share, max_repeats)).withColumnRenamed("source", "_source")
    # The caller's columns travel in one, so that their names can't clash with those used here.
    rows = docs.select(
        F.struct(*[c for c in docs.columns if c not in added]).alias("row"), F.col(source).alias("of"),
        hashed.alias("hash"), word_count(text).alias("size"),
    )
    times = F.col("copies") + (F.col("hash") < F.col("below")).cast("long")
    return rows.join(sized(cuts), F.col("of").eqNullSafe(F.col("_source"))).select(
        "row.*", "size", "source_size", "target", times.alias("times")
    )
