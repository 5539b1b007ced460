"""Continuous cleaning: validate messages as they arrive and upsert readings by key.

Each micro-batch is validated and reduced to its last valid arrival per key.
It is then merged into the clean table, which is partitioned by reading day:
only the days the batch touches are read and replaced. A stored row is
replaced only by a later arrival, never merely by a later batch.

A batch is first staged under its batch id: the merged days, plus the changes
the monthly view needs. For every key of the batch, the change adds the
winning row and retracts the row it replaced. Applying the stage then
overwrites the touched days and adds the changes to the view's running sums.
A replayed batch finds its stage and applies the same result again, so
restarts neither lose nor repeat anything.

Views:

* ``monthly_summary``: per home and month of year, running counts and exact
  decimal sums, from which the rounded means are read.
* ``threshold_alerts``: a flag stored on each clean row, so corrections update
  it by key.
* ``hourly_peaks``: per home and clock hour, recomputed for the touched days
  from their complete merged content.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.operators.dedup import keep_last
from thermolake.operators.validation import tag_messages
from thermolake.schema import HOME, MEASURES, TS
from thermolake.sources import snapshots
from thermolake.sources.partitioned import DAY, DayTable, with_day

KEY = [HOME, TS]
# measures of the monthly view and their rounding, in output order
SUMMARY = [
    ("temp_salon", "temperature_salon", 2),
    ("temp_bureau", "temperature_bureau", 2),
    ("hum_salon", "humidity_salon", 2),
    ("hum_bureau", "humidity_bureau", 2),
    ("air_salon", "air_salon", 0),
]


def _valid_readings(batch: DataFrame, value: str, arrival: Sequence[str]) -> DataFrame:
    tagged = tag_messages(batch, value=value).filter(F.col("reason").isNull())
    return tagged.select(*arrival, F.col(HOME), F.col("ts").alias(TS), *MEASURES)


def _contributions(rows: DataFrame, sign: int) -> DataFrame:
    cols = [F.col(HOME), F.month(TS).alias("month"), F.lit(sign).cast("bigint").alias("rows")]
    for name, measure, _ in SUMMARY:
        v = F.col(measure)
        cols += [
            (F.when(v.isNotNull(), F.lit(sign)).otherwise(F.lit(0))).cast("bigint").alias(f"n_{name}"),
            (F.coalesce(v, F.lit(0)) * F.lit(sign)).cast("decimal(38,15)").alias(f"s_{name}"),
        ]
    return rows.select(*cols)


def _sum_state(rows: DataFrame) -> DataFrame:
    aggs = [F.sum("rows").alias("rows")]
    for name, _, _ in SUMMARY:
        aggs += [F.sum(f"n_{name}").alias(f"n_{name}"), F.sum(f"s_{name}").cast("decimal(38,15)").alias(f"s_{name}")]
    return rows.groupBy(HOME, "month").agg(*aggs)


def summary_from_state(state: DataFrame) -> DataFrame:
    """Rounded means from running counts and sums; groups whose rows were all retracted disappear."""
    out = [F.col(HOME), F.col("month").cast("int").alias("month")]
    for name, _, places in SUMMARY:
        n, s = F.col(f"n_{name}"), F.col(f"s_{name}")
        out.append(F.when(n > 0, F.round(s / n, places)).cast("double").alias(name))
    return state.filter(F.col("rows") > 0).select(*out)


class TopicCleaner:
    """State of one continuous cleaning job under ``root``.

    ``arrival`` names the columns that order arrivals, ``value`` the message
    text column, and ``views`` the derived tables to maintain.
    """

    def __init__(
        self,
        root: str,
        arrival: Sequence[str] = ("partition", "offset"),
        value: str = "value",
        views: Sequence[str] = (),
        threshold: str = "27",
    ):
        self.root = root.rstrip("/")
        self.arrival = list(arrival)
        self.value = value
        self.views = list(views)
        self.threshold = Decimal(threshold)
        self.clean = DayTable(f"{self.root}/clean")
        self.peaks = DayTable(f"{self.root}/hourly_peaks")
        self.monthly_root = f"{self.root}/monthly_state"

    def _stage(self, batch: DataFrame, stage: str) -> None:
        spark = batch.sparkSession
        alert = (F.col("temperature_bureau") >= F.lit(self.threshold)).alias("alert")
        rows = _valid_readings(batch, self.value, self.arrival).select("*", F.coalesce(alert, F.lit(False)).alias("alert"))
        winners = with_day(keep_last(rows, KEY, self.arrival))
        merged = self.clean.merged_days(spark, winners, KEY, self.arrival)
        self.clean.stage(merged, stage)
        if "monthly_summary" in self.views:
            keys = winners.select(*KEY)
            days = winners.select(DAY).distinct()
            before = self.clean.days_of(spark, days)
            after = spark.read.schema(merged.schema).parquet(f"{stage}/merged").join(keys, KEY, "left_semi")
            change = _contributions(after, 1)
            if before is not None:
                change = change.unionByName(_contributions(before.join(keys, KEY, "left_semi"), -1))
            _sum_state(change).write.mode("overwrite").parquet(f"{stage}/monthly_change")
        self.clean.seal(spark, merged.schema, stage)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        stage = f"{self.root}/_batches/{batch_id:012d}"
        if self.clean.staged(spark, stage) is None:
            self._stage(batch, stage)
        merged = self.clean.staged(spark, stage)
        if merged.isEmpty():
            self.clean.drop_stage(spark, stage)
            return
        self.clean.replace_days(merged)
        if "hourly_peaks" in self.views:
            self.peaks.replace_days(
                merged.groupBy(HOME, F.date_trunc("hour", TS).cast("timestamp_ntz").alias("window_start"), DAY).agg(
                    F.count(F.lit(1)).alias("readings"), F.max("air_salon").alias("peak")
                )
            )
        if "monthly_summary" in self.views and not snapshots.has_version(spark, self.monthly_root, batch_id):
            change = spark.read.parquet(f"{stage}/monthly_change")
            old = snapshots.read_before(spark, self.monthly_root, batch_id)
            state = change if old is None else _sum_state(old.unionByName(change))
            snapshots.write_version(state, self.monthly_root, batch_id)
        # Everything of this batch is applied: a replay from here finds the days
        # already merged and the summary version written, so the stage can go.
        self.clean.drop_stage(spark, stage)

    def run(self, stream: DataFrame, checkpoint: str, drain: bool = True, trigger_seconds: int = 60):
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=f"{trigger_seconds} seconds")
        query = writer.start()
        if drain:
            query.awaitTermination()
        return query

    def _clean_rows(self, spark: SparkSession) -> DataFrame:
        table = self.clean.read(spark)
        if table is None:
            schema = "home string, timestamp timestamp_ntz, " + ", ".join(f"{m} decimal(28,15)" for m in MEASURES)
            return spark.createDataFrame([], schema + ", alert boolean")
        return table

    def clean_table(self, spark: SparkSession) -> DataFrame:
        return self._clean_rows(spark).select(HOME, TS, *MEASURES)

    def view(self, spark: SparkSession, name: str) -> DataFrame:
        if name == "threshold_alerts":
            return self._clean_rows(spark).filter(F.col("alert")).select(HOME, TS, "temperature_bureau")
        if name == "hourly_peaks":
            peaks = self.peaks.read(spark)
            if peaks is None:
                return spark.createDataFrame([], "home string, window_start timestamp_ntz, readings bigint, peak decimal(28,15)")
            return peaks.select(HOME, "window_start", "readings", "peak")
        if name == "monthly_summary":
            state = snapshots.read_latest(spark, self.monthly_root)
            if state is None:
                return spark.createDataFrame([], "home string, month int, temp_salon double, temp_bureau double, "
                                                 "hum_salon double, hum_bureau double, air_salon double")
            return summary_from_state(state)
        raise ValueError(name)


def outcome_counts(messages: DataFrame) -> DataFrame:
    """Running count of messages per validation outcome (a stateful streaming aggregate)."""
    tagged = tag_messages(messages)
    return tagged.groupBy(F.coalesce(F.col("reason"), F.lit("valid")).alias("outcome")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def run_outcome_counts(messages: DataFrame, root: str, checkpoint: str, drain: bool = True):
    """Keep the running outcome counts under ``root``, one snapshot per batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        if not snapshots.has_version(batch.sparkSession, root, batch_id):
            snapshots.write_version(batch, root, batch_id)

    writer = (
        outcome_counts(messages).writeStream.outputMode("complete").foreachBatch(write)
        .option("checkpointLocation", checkpoint)
    )
    query = (writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="60 seconds")).start()
    if drain:
        query.awaitTermination()
    return query


def run_late_alerts(messages: DataFrame, sink: str, checkpoint: str, min_seconds: int = 900, drain: bool = True):
    """Append each late message once to an alert sink (exactly once across restarts)."""
    from thermolake.plans.diagnostics import late_arrivals

    writer = (
        late_arrivals(messages, min_seconds).writeStream.format("parquet").option("path", sink)
        .option("checkpointLocation", checkpoint).outputMode("append")
    )
    query = (writer.trigger(availableNow=True) if drain else writer.trigger(processingTime="60 seconds")).start()
    if drain:
        query.awaitTermination()
    return query
