"""Readings tables partitioned by reading day, merged a few days at a time.

New rows touch few calendar days (today, plus some late data). A merge reads
only those day partitions (a semi-join with the small, bounded list of touched
days lets Spark prune the others), keeps the latest arrival of every key, and
replaces just those days with a dynamic partition overwrite. The merged days
are staged first, because a job may not overwrite the files it reads. Keeping
the latest arrival makes a merge idempotent: merging the same rows again
changes nothing.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from thermolake.operators.dedup import keep_last
from thermolake.schema import TS
from thermolake.sources.files import delete_own, exists, read_text, write_text

DAY = "day"
_SEAL = "staged.json"


def with_day(df: DataFrame) -> DataFrame:
    return df.withColumn(DAY, F.to_date(F.col(TS)))


def by_day(rows: DataFrame) -> DataFrame:
    """Group rows by day before a partitioned write, so each day gets few files.

    The rebalance hint lets adaptive execution split a day that is too large
    for one task.
    """
    return rows.hint("rebalance", DAY)


class DayTable:
    def __init__(self, path: str):
        self.path = path.rstrip("/")

    def exists(self, spark: SparkSession) -> bool:
        return exists(spark, f"{self.path}/_SUCCESS") or exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame | None:
        if not exists(spark, self.path):
            return None
        return spark.read.parquet(self.path)

    def days_of(self, spark: SparkSession, days: DataFrame) -> DataFrame | None:
        """Stored rows of the given days; the day list is one row per calendar day, so it is broadcast."""
        table = self.read(spark)
        return None if table is None else table.join(F.broadcast(days), DAY, "left_semi")

    def merged_days(
        self, spark: SparkSession, batch: DataFrame, key: Sequence[str], arrival: Sequence[str]
    ) -> DataFrame:
        """Complete new content of every day the batch touches (batch rows must carry ``day``)."""
        days = batch.select(DAY).distinct()
        old = self.days_of(spark, days)
        rows = batch if old is None else old.unionByName(batch)
        return keep_last(rows, key, arrival)

    def stage(self, rows: DataFrame, stage: str) -> None:
        """Write complete new days to the folder ``stage``, to be applied later; ``seal`` ends it."""
        by_day(rows).write.mode("overwrite").partitionBy(DAY).parquet(f"{stage}/merged")

    @staticmethod
    def seal(spark: SparkSession, schema: StructType, stage: str) -> None:
        """Mark a stage as complete, with the schema of its days."""
        write_text(spark, f"{stage}/{_SEAL}", schema.json())

    @staticmethod
    def staged(spark: SparkSession, stage: str) -> DataFrame | None:
        """The days of a complete stage, or None; a stage may hold no rows."""
        if not exists(spark, f"{stage}/{_SEAL}"):
            return None
        schema = StructType.fromJson(json.loads(read_text(spark, f"{stage}/{_SEAL}")))
        return spark.read.schema(schema).parquet(f"{stage}/merged")

    @staticmethod
    def drop_stage(spark: SparkSession, stage: str) -> None:
        """Remove an applied stage, its seal first, so that a stop in between leaves no stage that looks complete."""
        delete_own(spark, f"{stage}/{_SEAL}")
        delete_own(spark, stage)

    def replace_days(self, rows: DataFrame) -> None:
        """Overwrite exactly the days present in ``rows``."""
        (
            by_day(rows).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(DAY)
            .parquet(self.path)
        )
