"""Land the topic as plain text: one message per line, in files that roll by count or time.

Each micro-batch writes its own folder, which replaces what an interrupted try
left there, so a restart neither loses nor repeats a message. Within a batch,
messages are sorted by partition and offset over all tasks. Spark numbers the
files it writes in that order, so file names give the order of arrival.

A line break would cut a message in two. In JSON it is white space between
values, or else makes the text invalid, and a tab does the same in either
place. So line breaks become tabs, and every message stays what it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.plans.diagnostics import EmptyRawZone
from thermolake.sources import snapshots
from thermolake.sources.files import exists, list_dirs
from thermolake.sources.raw_zone import file_lines

#: Folder of the zone that holds compacted batches.
COMPACTED = "compacted"
#: Number of the batch, task and file in a path such as ``batch=7/partition=3/part-00002-...-c015.txt``.
_PLACE = r"/batch=([0-9]+)/partition=[0-9]+/part-([0-9]+)-.*?(?:[.-]c([0-9]+))?\.txt$"


def on_one_line(value: Column) -> Column:
    """Message text without line breaks, valid or invalid as before."""
    return F.translate(value, "\r\n", "\t\t")


def write_batch(messages: DataFrame, batch: int, zone: str, records_per_file: int) -> None:
    """Write one batch's messages, replacing an earlier try; null values (tombstones) leave no line."""
    lines = messages.filter(F.col("value").isNotNull()).select("partition", "offset", on_one_line(F.col("value")).alias("line"))
    ordered = lines.repartitionByRange("partition", "offset").sortWithinPartitions("partition", "offset")
    (
        ordered.select("partition", "line").write.mode("overwrite").option("maxRecordsPerFile", records_per_file)
        .option("lineSep", "\n").partitionBy("partition").text(f"{zone}/batch={batch:012d}")
    )


def land_text(
    messages: DataFrame, zone: str, checkpoint: str, records_per_file: int = 10_000, drain: bool = True, roll_seconds: int = 60
):
    """Append every message with a value to the text zone.

    A file ends after ``records_per_file`` messages or, when running on,
    ``roll_seconds`` after the last batch began. ``drain`` lands the backlog
    and stops; the next run resumes from the checkpoint.
    """
    writer = messages.select("partition", "offset", "value").writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: write_batch(batch, number, zone, records_per_file)
    )
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=f"{roll_seconds} seconds")
    query = writer.start()
    if drain:
        query.awaitTermination()
    return query


def _batch_lines(spark: SparkSession, zone: str, after: int) -> DataFrame | None:
    """Lines of the complete batches with a number above ``after``."""
    newer = [name for name in list_dirs(spark, zone) if name.startswith("batch=") and int(name[6:]) > after]
    landed = [name for name in newer if exists(spark, f"{zone}/{name}/_SUCCESS")]
    files = [f"{zone}/{name}/*/*.txt" for name in landed if list_dirs(spark, f"{zone}/{name}")]
    if not files:
        return None
    texts = spark.read.format("text").option("wholetext", "true").load(files).select("value", F.col("_metadata.file_path").alias("path"))
    numbers = [F.lpad(F.coalesce(F.nullif(F.regexp_extract("path", _PLACE, i), F.lit("")), F.lit("0")), 12, "0") for i in (1, 2, 3)]
    named = texts.select("value", F.concat(F.regexp_extract("path", "^(.*/)", 1), F.concat_ws("+", *numbers), F.lit(".txt")).alias("path"))
    return file_lines(named)


def read_text_landing(spark: SparkSession, zone: str) -> DataFrame:
    """Lines of all complete batches as (partition, file_name, line_no, line), ``file_name`` rising with arrival.

    Compacted batches come from the compacted files, and only newer ones from
    their own. Fails if nothing has landed.
    """
    compacted = f"{zone}/{COMPACTED}"
    version = snapshots.latest_version(spark, compacted)
    newer = _batch_lines(spark, zone, -1 if version is None else version)
    if version is None:
        if newer is None:
            raise EmptyRawZone(f"nothing landed in {zone}")
        return newer
    older = snapshots.read_latest(spark, compacted).select("partition", "file_name", "line_no", "line")
    return older if newer is None else older.unionByName(newer)


def compact_text_landing(spark: SparkSession, zone: str) -> int | None:
    """Rewrite all complete batches into few large files per partition, in order of arrival.

    The new files are a version named after the last batch they hold. Readers
    switch to it at once when it is complete, and read only later batches from
    their small files, so a stop at any point loses and repeats nothing. The
    small files it replaces are left for the operator to remove. Returns the
    last batch, or None if there is nothing new.
    """
    compacted = f"{zone}/{COMPACTED}"
    version = snapshots.latest_version(spark, compacted)
    batches = [int(name[6:]) for name in list_dirs(spark, zone) if name.startswith("batch=") and exists(spark, f"{zone}/{name}/_SUCCESS")]
    last = max(batches, default=-1)
    if last <= (-1 if version is None else version):
        return None
    try:
        lines = read_text_landing(spark, zone)
    except EmptyRawZone:
        return None
    ordered = lines.repartitionByRange("partition", "file_name", "line_no").sortWithinPartitions("partition", "file_name", "line_no")
    ordered.write.mode("overwrite").partitionBy("partition").parquet(snapshots.version_path(compacted, last))
    return last
