"""Incremental cleaning of the raw zone: each run processes only files it has not seen.

The state under ``root`` is the clean table, partitioned by reading day and
holding each row's arrival columns, and an append-only ledger of processed
file names. A run picks the visible files missing from the ledger (an
anti-join on file names), validates their lines, and merges them into the
days they touch: the later arrival in (partition, file_name, line_no) order
wins, not the later run. New days are staged before any stored day is
replaced, and a run first applies the stage that a stopped run has left, so a
stop at any point loses nothing. A rerun with no new files changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.operators.cleaning import RAW_ARRIVAL, txt_files
from thermolake.operators.dedup import keep_last
from thermolake.schema import HOME, MEASURES, READING_DDL, TS
from thermolake.sources.files import exists
from thermolake.sources.partitioned import DayTable, with_day
from thermolake.streaming.upsert import _valid_readings


class IncrementalCleaner:
    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self.clean = DayTable(f"{self.root}/clean")
        self.ledger = f"{self.root}/files"

    def processed_files(self, spark: SparkSession) -> DataFrame:
        if not exists(spark, self.ledger):
            return spark.createDataFrame([], "file_name string")
        return spark.read.parquet(self.ledger)

    def run(self, lines: DataFrame) -> int:
        """Process the visible files not yet in the ledger; returns the number of new files.

        If an earlier run stopped while its days were being replaced, they are
        replaced again first, from its stage.
        """
        spark = lines.sparkSession
        stage = f"{self.root}/_runs/current"
        if self.clean.staged(spark, stage) is not None:
            self._apply(spark, stage)
        finished = txt_files(lines)
        new_files = finished.select("file_name").distinct().join(self.processed_files(spark), "file_name", "left_anti")
        # pin the list of new files, so the merge and the ledger see the same files
        new_files.write.mode("overwrite").parquet(f"{stage}/files")
        new_files = spark.read.schema("file_name string").parquet(f"{stage}/files")
        count = new_files.count()
        if count:
            self._stage(finished.join(new_files, "file_name", "left_semi"), stage)
            self._apply(spark, stage)
        return count

    def _stage(self, lines: DataFrame, stage: str) -> None:
        """Validate raw lines and stage the new content of the days they touch."""
        spark = lines.sparkSession
        winners = with_day(keep_last(_valid_readings(lines, "line", RAW_ARRIVAL), [HOME, TS], RAW_ARRIVAL))
        merged = self.clean.merged_days(spark, winners, [HOME, TS], RAW_ARRIVAL)
        self.clean.stage(merged, stage)
        self.clean.seal(spark, merged.schema, stage)

    def _apply(self, spark: SparkSession, stage: str) -> None:
        """Replace the staged days and record their files; doing it again changes nothing."""
        merged = self.clean.staged(spark, stage)
        if not merged.isEmpty():
            self.clean.replace_days(merged)
        if exists(spark, f"{stage}/files"):
            files = spark.read.schema("file_name string").parquet(f"{stage}/files")
            files.join(self.processed_files(spark), "file_name", "left_anti").write.mode("append").parquet(self.ledger)
        self.clean.drop_stage(spark, stage)

    def run_zone(self, spark: SparkSession, zone: str, checkpoint: str):
        """Clean the new finished files of a text raw zone, tracked by a file-stream checkpoint.

        Each run lists the zone, reads only files the checkpoint has not seen,
        merges them, and stops; a restart resumes from the checkpoint.
        """
        from thermolake.sources.raw_zone import stream_text_zone

        def merge(batch: DataFrame, batch_id: int) -> None:
            stage = f"{self.root}/_runs/zone-batch-{batch_id:012d}"
            if self.clean.staged(spark, stage) is None:
                self._stage(batch, stage)
            self._apply(spark, stage)

        query = (
            stream_text_zone(spark, zone).writeStream.foreachBatch(merge)
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
        )
        query.awaitTermination()
        return query

    def table(self, spark: SparkSession) -> DataFrame:
        table = self.clean.read(spark)
        if table is None:
            return spark.createDataFrame([], READING_DDL)
        return table.select(HOME, TS, *MEASURES)


