"""Fill holes in the readings table from backup loggers.

A logger's values are screened first: those outside their plausible range, and
those in a run of one repeated value, are set aside with the reason. What is
left only fills nulls and missing rows, so a stored value never changes and a
second backfill finds nothing to do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.operators.partitioning import materialize
from thermolake.plans.profiles import is_implausible
from thermolake.plans.quality import stuck_sensor_runs
from thermolake.schema import HOME, KEY, MEASURES, TS


def _with_runs(delivery: DataFrame) -> DataFrame:
    """Add ``runs``: the frozen stretches of the row's home that touch its day.

    Runs are gathered per home and day, so the rows of a home meet them without
    being multiplied.
    """
    days = F.explode(F.sequence(F.to_date("run_start"), F.to_date("run_end")))
    per_day = stuck_sensor_runs(delivery).select(HOME, days.alias("day"), F.struct("measure", "run_start", "run_end").alias("run"))
    gathered = per_day.groupBy(HOME, "day").agg(F.collect_list("run").alias("runs"))
    return delivery.withColumn("day", F.to_date(TS)).join(gathered, [HOME, "day"], "left").drop("day")


def screen(delivery: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a delivery into its usable rows, bad values nulled, and the quarantined values.

    A quarantined value has its home, timestamp, measure, value and reason:
    ``implausible``, else ``frozen``. Exact copies of a row count once.
    """
    delivery = materialize(delivery.select(*KEY, *MEASURES).dropDuplicates(KEY))

    def frozen(m: str) -> F.Column:
        inside = F.exists("runs", lambda r: (r["measure"] == m) & F.col(TS).between(r["run_start"], r["run_end"]))
        return F.coalesce(inside, F.lit(False)) & F.col(m).isNotNull()

    reasons = F.struct(*[F.when(is_implausible(m), "implausible").when(frozen(m), "frozen").alias(m) for m in MEASURES])
    judged = materialize(_with_runs(delivery).select(*KEY, *MEASURES, reasons.alias("reason")))
    usable = judged.select(*KEY, *[F.when(F.col(f"reason.{m}").isNull(), F.col(m)).alias(m) for m in MEASURES])
    cells = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value"), F.col(f"reason.{m}").alias("reason")) for m in MEASURES])
    return usable, judged.select(*KEY, F.inline(F.filter(cells, lambda c: c["reason"].isNotNull())))


def backfill(table: DataFrame, usable: DataFrame) -> DataFrame:
    """The table with its null measures and missing rows taken from ``usable``; rows without any value are not added."""
    some = usable.filter(F.coalesce(*MEASURES).isNotNull())
    return table.alias("t").join(some.alias("d"), KEY, "full_outer").select(
        *KEY, *[F.coalesce(F.col(f"t.{m}"), F.col(f"d.{m}")).alias(m) for m in MEASURES]
    )
