"""Approximate answers with bounded error, for sizing and monitoring at scale.

Quantiles use Spark's ``percentile_approx`` (a mergeable sketch: partial
aggregation before the shuffle, relative rank error 1/accuracy), distinct
counts use HyperLogLog sketches, and heavy hitters use the frequent-items sketch
followed by exact counts for the few candidates it returns.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from thermolake.operators.validation import tag_messages
from thermolake.plans import diagnostics
from thermolake.schema import HOME, MEASURES, TS

ACCURACY = 10_000


def monthly_quantiles(readings: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = ACCURACY) -> DataFrame:
    """Approximate quantiles of each measure per home and month of year."""
    wide = readings.groupBy(HOME, F.month(TS).alias("month")).agg(
        *[F.percentile_approx(m, list(quantiles), accuracy).alias(m) for m in MEASURES]
    )
    names = [f"q{round(q * 100)}" for q in quantiles]
    entries = [
        F.struct(F.lit(m).alias("measure"), *[F.col(m)[i].alias(n) for i, n in enumerate(names)]) for m in MEASURES
    ]
    return wide.select(HOME, "month", F.explode(F.array(*entries)).alias("__q")).select(HOME, "month", "__q.*")


def distinct_readings(messages: DataFrame, log_buckets: int = 14) -> DataFrame:
    """Estimated number of distinct reading instants per home among valid messages.

    The sketch counts small sets exactly; with 2^14 buckets larger ones are off by about 1%.
    """
    valid = tag_messages(messages).filter(F.col("reason").isNull())
    return valid.groupBy(HOME).agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("ts"), F.lit(log_buckets))).alias("estimate"))


def lateness_quantiles(messages: DataFrame, quantiles=(0.5, 0.95, 0.99), accuracy: int = ACCURACY) -> DataFrame:
    """Approximate publish-lateness quantiles per topic partition."""
    late = diagnostics.lateness(messages)
    names = [f"p{round(q * 100)}" for q in quantiles]
    agg = late.groupBy("partition").agg(F.percentile_approx("lateness_seconds", list(quantiles), accuracy).alias("__q"))
    return agg.select("partition", *[F.col("__q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_keys(messages: DataFrame, share: float = 0.01, support: float = 0.005) -> DataFrame:
    """Keys carrying at least ``share`` of all keyed messages, with their counts.

    The frequent-items sketch returns every key above ``support`` (and some
    below it) in bounded memory. A second pass counts each message under its
    key if the key is a candidate (at most about 1/support of them) and under
    null otherwise, which gives the exact candidate counts and the total at once.
    """
    spark = messages.sparkSession
    keyed = messages.filter(F.col("key").isNotNull()).select("key")
    found = keyed.stat.freqItems(["key"], support).collect()
    items = (found[0][0] if found else None) or []
    if not items:
        return spark.createDataFrame([], "key string, estimate bigint")
    bucket = F.when(F.col("key").isin(*items), F.col("key"))
    counted = keyed.groupBy(bucket.alias("key")).agg(F.count(F.lit(1)).alias("estimate"))
    total = F.sum("estimate").over(Window.partitionBy())
    # at most len(items) + 1 rows: the window over them is bounded
    return (
        counted.withColumn("__total", total)
        .filter(F.col("key").isNotNull() & (F.col("estimate") >= F.lit(share) * F.col("__total")))
        .select("key", F.col("estimate").cast("bigint").alias("estimate"))
    )


def _d(readings: DataFrame) -> DataFrame:
    return readings.select(
        "*",
        (F.col("temperature_bureau") - F.col("temperature_salon")).alias("d"),
        (F.col("humidity_bureau") - F.col("humidity_salon")).alias("h"),
    )


# Above every difference of two decimal(28,15) values: stands for a null
# difference, which ranks after all others.
NULL_LAST = Decimal("99999999999999.999999999999999")


def rank_band_contrast(
    readings: DataFrame, low: float = 0.2, high: float = 0.9, accuracy: int = ACCURACY
) -> DataFrame:
    """The band contrast with cut-offs at approximate quantiles of the ranking difference.

    Null differences count as larger than every value, so they are replaced by
    a value above all differences before the quantiles are taken; the cut-offs
    and the band means then take one pass each. Many rows may share a cut-off's
    value. They belong to the band if its share of the rows is closer to the
    wanted one with them than without.
    """
    rows = _d(readings)
    ranked = F.coalesce(F.col("d"), F.lit(NULL_LAST).cast("decimal(29,15)"))
    found = rows.agg(F.percentile_approx(ranked, [low, high], accuracy)).collect()[0][0]
    if not found:
        return readings.sparkSession.createDataFrame([(None, None)], "low_band_mean double, high_band_mean double")
    c_low, c_high = found
    d = F.col("d")
    bands = {
        "low": (low, d <= F.lit(c_low), d < F.lit(c_low)),
        "high": (1 - high, (d >= F.lit(c_high)) | d.isNull(), (d > F.lit(c_high)) | d.isNull()),
    }

    def band(share, with_ties, without):
        def mean(cond):
            return F.round(F.avg(F.when(cond, F.col("h"))), 2).cast("double")

        def miss(cond):
            return F.abs(F.count_if(cond) / F.count(F.lit(1)) - share)

        return F.when(miss(with_ties) <= miss(without), mean(with_ties)).otherwise(mean(without))

    return rows.agg(*[band(*parts).alias(f"{name}_band_mean") for name, parts in bands.items()])


def global_percent_rank(readings: DataFrame, points: int = 400, accuracy: int = ACCURACY) -> DataFrame:
    """Percent rank by office-minus-living-room temperature with a bounded rank error.

    ``points`` approximate quantiles of the non-null differences split the
    values into ranges; a value's rank is estimated from the number of cut
    points below it (a bounded list, broadcast to the binary search of a CASE
    expression). Equal values get equal ranks and ranks never decrease.
    """
    from thermolake.operators.ranking import _bucket_expr

    rows = _d(readings)
    qs = [i / points for i in range(1, points + 1)]
    # counts and cut points in one pass
    stats = rows.agg(
        F.count(F.lit(1)).alias("n"), F.count("d").alias("m"), F.percentile_approx("d", qs, accuracy).alias("cuts")
    ).collect()[0]
    n, m = stats["n"], stats["m"]
    cuts = sorted(stats["cuts"] or [])
    distinct = sorted(set(cuts))
    # number of cut points strictly below each distinct cut value
    below = {v: sum(1 for c in cuts if c < v) for v in distinct}
    mult = {v: sum(1 for c in cuts if c == v) for v in distinct}
    scale = Fraction(m, max(n - 1, 1)) / Fraction(max(len(cuts), 1))
    pos = _bucket_expr(F.col("d"), distinct)
    lookup = readings.sparkSession.createDataFrame(
        [(i + 1, v, below[v], mult[v]) for i, v in enumerate(distinct)],
        "pos int, cut decimal(29,15), cut_below int, cut_mult int",
    )
    staged = rows.withColumn("pos", pos)
    joined = staged.join(F.broadcast(lookup), "pos", "left")
    # cut points below d: all of those below the matched cut, plus its copies if d is above it
    est = F.when(F.col("pos") == 0, F.lit(0)).when(
        F.col("d") == F.col("cut"), F.col("cut_below")
    ).otherwise(F.col("cut_below") + F.col("cut_mult"))
    pct = F.when(F.lit(n) <= 1, F.lit(0.0)).when(
        F.col("d").isNull(), F.lit(float(Fraction(m, max(n - 1, 1))))
    ).otherwise(est * F.lit(float(scale)))
    return joined.select(HOME, TS, "d", F.least(F.greatest(pct, F.lit(0.0)), F.lit(1.0)).alias("pct_approx"))
