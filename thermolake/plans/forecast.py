"""Forecast a room's temperature one hour ahead from the home's own readings.

Every reading gets what was known an hour before: the room's last temperature,
how it compares with the hours before and with outdoors, and the time of day.
Each home has a linear model of the change since the last temperature, fitted
by least squares on its older readings. The fit favours no change, which a home
with few readings stays close to.

What was known comes from a window over the home's day and the day before,
which every reading joins a second time. So no task holds more than two days of
one home. The fit needs one row of sums per home.
"""

from __future__ import annotations

from math import pi

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from thermolake.operators.partitioning import materialize
from thermolake.plans.profiles import is_implausible
from thermolake.schema import HOME, TS

_SECOND = 1_000_000
FEATURES = ["one", "distance", "trend", "contrast", "sin1", "cos1", "sin2", "cos2"]
#: How strongly the fit favours no change, in readings.
CAUTION = 20.0
#: Temperatures are measured from here, so that sums stay small.
USUAL = 20.0


def newest_share(readings: DataFrame, parts: int) -> DataFrame:
    """Add ``newest``: whether a row is among the last floor(n / ``parts``) of its home's n rows by time."""
    days = readings.groupBy(HOME, F.to_date(TS).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
    later = Window.partitionBy(HOME).orderBy(F.col("day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    totals = days.select(
        F.col(HOME).alias("of"), "day", F.coalesce(F.sum("rows").over(later), F.lit(0)).alias("after"),
        F.floor(F.sum("rows").over(Window.partitionBy(HOME)) / parts).alias("wanted"),
    )
    staged = readings.withColumn("day", F.to_date(TS))
    place = F.row_number().over(Window.partitionBy(HOME, "day").orderBy(F.col(TS).desc()))
    numbered = staged.withColumn("place", place).alias("r").join(totals.alias("t"), (F.col(HOME) == F.col("of")) & (F.col("r.day") == F.col("t.day")))
    return numbered.select(*[F.col(f"r.{c}") for c in readings.columns], (F.col("place") + F.col("after") <= F.col("wanted")).alias("newest"))


def known_before(readings: DataFrame, inside: str, outside: str, ahead_seconds: int) -> DataFrame:
    """Add the features of every row, all from readings of the home at least ``ahead_seconds`` older.

    Implausible values count as missing. Features are null if the home has no
    such reading today or yesterday.
    """

    def plausible(m: str) -> Column:
        return F.when(~is_implausible(m), F.col(m)).cast("double") - USUAL

    staged = readings.select(HOME, TS, "newest", plausible(inside).alias("value"), plausible(outside).alias("air"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    staged = staged.withColumn("micros", F.timestamp_diff("MICROSECOND", epoch, F.col(TS)))
    day = F.to_date(TS)
    seen_in = F.array(F.struct(day.alias("day"), F.lit(True).alias("own")), F.struct(F.date_add(day, 1).alias("day"), F.lit(False).alias("own")))
    dealt = staged.select("*", F.inline(seen_in))
    older = Window.partitionBy(HOME, "day").orderBy("micros")
    so_far = older.rangeBetween(Window.unboundedPreceding, -ahead_seconds * _SECOND)
    lately = older.rangeBetween(-(ahead_seconds + 3 * 3600) * _SECOND, -ahead_seconds * _SECOND)
    last = F.last("value", ignorenulls=True).over(so_far)
    angle = F.pmod(F.col("micros") / _SECOND, F.lit(86_400.0)) * F.lit(2 * pi / 86_400)
    known = dealt.select(
        HOME, TS, "newest", "value", "own", last.alias("last"), F.lit(1.0).alias("one"), (last / 10).alias("distance"),
        F.coalesce(last - F.avg("value").over(lately), F.lit(0.0)).alias("trend"),
        F.coalesce((last - F.last("air", ignorenulls=True).over(so_far)) / 10, F.lit(0.0)).alias("contrast"),
        F.sin(angle).alias("sin1"), F.cos(angle).alias("cos1"), F.sin(2 * angle).alias("sin2"), F.cos(2 * angle).alias("cos2"),
    )
    return known.filter("own").drop("own")


@pandas_udf(ArrayType(DoubleType()))
def _weights(moments: pd.Series) -> pd.Series:
    """Least-squares weights from the sums of products of features (by row), then of features and change."""
    n, out = len(FEATURES), []
    for sums in moments:
        products = np.array(sums[: n * n]).reshape(n, n)
        out.append(np.linalg.solve(products + np.eye(n) * CAUTION, np.array(sums[n * n :])))
    return pd.Series(out)


def heat_forecast(
    readings: DataFrame, inside: str = "temperature_bureau", outside: str = "temperature_exterieur", parts: int = 5, ahead_seconds: int = 3600
) -> DataFrame:
    """Predicted temperature of the newest ``1 / parts`` of each home's readings, learned from its other readings.

    A prediction uses nothing newer than ``ahead_seconds`` before its time.
    A home without a model repeats its last temperature. Without one since the
    day before, the prediction is the home's mean, or else the mean of all homes.
    """
    known = materialize(known_before(newest_share(readings, parts), inside, outside, ahead_seconds))
    usable = known.filter("not newest and value is not null")
    change, with_last = F.col("value") - F.col("last"), F.col("last").isNotNull()
    sums = [F.sum(F.when(with_last, F.col(a) * F.col(b))) for a in FEATURES for b in FEATURES]
    sums += [F.sum(F.when(with_last, F.col(a) * change)) for a in FEATURES]
    fitted = usable.groupBy(HOME).agg(
        F.array(*[F.coalesce(s, F.lit(0.0)) for s in sums]).alias("moments"), F.avg("value").alias("mean"), F.count(F.lit(1)).alias("rows")
    )
    models = materialize(fitted.select(F.col(HOME).alias("of"), _weights("moments").alias("w"), "mean", "rows"))
    overall = models.agg(F.sum(F.col("mean") * F.col("rows")) / F.sum("rows")).first()[0] or 0.0
    line = sum((F.col("w")[i] * F.col(name) for i, name in enumerate(FEATURES)), F.col("last"))
    return known.filter("newest").join(models, F.col(HOME) == F.col("of"), "left").select(
        HOME, TS, (F.coalesce(line, "last", "mean", F.lit(float(overall))) + USUAL).alias("predicted")
    )
