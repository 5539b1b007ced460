"""Aggregate expressions with the exactness the reports need.

Means are taken over exact decimals (Spark's decimal ``avg`` keeps four extra
digits) and rounded half away from zero before turning into doubles.
Correlations use Spark's numerically stable online moments over doubles and
return null for fewer than two pairs or a constant side. Pass them values from
``operators.centring``, whose doubles keep small differences.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_mean(col: Column, places: int) -> Column:
    """Exact mean of the non-null values, rounded half away from zero, as a double."""
    return F.round(F.avg(col), places).cast("double")


def both(x: Column, y: Column) -> Column:
    return x.isNotNull() & y.isNotNull()


def pearson(x: Column, y: Column) -> Column:
    """Population Pearson correlation over rows where both are non-null; null if undefined.

    Works on doubles, which keeps the aggregation buffers primitive. A side is
    constant if its extremes are equal.
    """
    ok = both(x, y)
    xd, yd = F.when(ok, x.cast("double")), F.when(ok, y.cast("double"))
    constant = (F.min(xd) == F.max(xd)) | (F.min(yd) == F.max(yd))
    value = F.covar_pop(xd, yd) / (F.stddev_pop(xd) * F.stddev_pop(yd))
    return F.when((F.count(xd) >= 2) & ~constant, value)


def pair_count(x: Column, y: Column) -> Column:
    return F.count(F.when(both(x, y), F.lit(1)))


def count_where(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))
