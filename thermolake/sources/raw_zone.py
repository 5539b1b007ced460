"""The raw zone as text files, and its compaction.

Files lie under ``<root>/<partition folder>/<file name>`` with one message per
line. Reading a whole file as one value and splitting it on line feeds keeps
exact line numbers (a carriage return before the line feed stays part of the
line); files are bounded by the landing roll, so each fits in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.sources import snapshots

# A partition folder is named "partition=<n>" or just "<n>".
PARTITION_DIR = r"/(?:partition=)?([0-9]+)/[^/]+$"


def file_lines(files: DataFrame) -> DataFrame:
    """Lines of whole-text file rows ``(value, path)`` as (partition, file_name, line_no, line)."""
    content = F.col("value")
    body = F.regexp_replace(content, "\n\\z", "")
    parts = F.when(content == F.lit(""), F.array().cast("array<string>")).otherwise(F.split(body, "\n", -1))
    return files.select(
        F.regexp_extract(F.col("path"), PARTITION_DIR, 1).cast("int").alias("partition"),
        F.regexp_extract(F.col("path"), r"([^/]+)$", 1).alias("file_name"),
        F.posexplode(parts).alias("pos", "line"),
    ).select("partition", "file_name", (F.col("pos") + 1).cast("int").alias("line_no"), "line")


def read_text_zone(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file in the raw zone, finished or not."""
    files = (
        spark.read.format("text").option("wholetext", "true").option("recursiveFileLookup", "true").load(root)
        .select("value", F.col("_metadata.file_path").alias("path"))
    )
    return file_lines(files)


def stream_text_zone(spark: SparkSession, root: str) -> DataFrame:
    """New finished ``.txt`` files of the raw zone as a stream of lines."""
    files = (
        spark.readStream.format("text").option("wholetext", "true").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.txt").load(root)
        .select("value", F.col("_metadata.file_path").alias("path"))
    )
    return file_lines(files)


def file_ranks(files: DataFrame, buckets: int) -> DataFrame:
    """Rank of every (partition, file_name), rising in that order, without a window over a whole partition.

    The file table is range-partitioned into ordered slices; each slice's row
    count goes into a table of at most ``buckets`` rows, whose running sum
    gives the slice's first rank, and rows are numbered within their slice.
    """
    ordered = files.repartitionByRange(buckets, "partition", "file_name").withColumn(
        "__slice", F.spark_partition_id()
    )
    totals = ordered.groupBy("__slice").agg(F.count(F.lit(1)).alias("__n"))
    starts = totals.select(
        "__slice",
        F.coalesce(
            F.sum("__n").over(Window.orderBy("__slice").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("__start"),
    )
    within = F.row_number().over(Window.partitionBy("__slice").orderBy("partition", "file_name"))
    # at most `buckets` rows: a proven bound
    return (
        ordered.withColumn("__within", within)
        .join(F.broadcast(starts), "__slice")
        .select("partition", "file_name", (F.col("__start") + F.col("__within")).cast("bigint").alias("file_rank"))
    )


def with_arrival(lines: DataFrame, buckets: int | None = None) -> DataFrame:
    """(partition, arrival, line), where arrival rises in (file_name, line_no) order within a partition.

    Files are ranked on the table of distinct file names (one row per file,
    far smaller than the lines), and arrival packs the rank above the line
    number.
    """
    if "arrival" in lines.columns:
        return lines.select("partition", "arrival", "line")
    buckets = buckets or max(8, int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))
    ranked = file_ranks(lines.select("partition", "file_name").distinct(), buckets)
    return lines.join(ranked, ["partition", "file_name"]).select(
        "partition",
        (F.shiftleft(F.col("file_rank"), 32) + F.col("line_no").cast("bigint")).alias("arrival"),
        "line",
    )


def compact(lines: DataFrame, root: str, rows_per_file: int = 5_000_000, bytes_per_file: int = 128 << 20) -> DataFrame:
    """Rewrite finished raw lines into few large files per partition, as a new complete version.

    A task sorts and writes about ``bytes_per_file`` bytes of text, or
    ``rows_per_file`` lines if these are fewer, so its memory does not grow
    with the zone.
    The new files are published only when fully written: readers of the
    compacted zone take the newest complete version, and the small files are
    left in place for the operator to retire.
    """
    spark = lines.sparkSession
    rows, size = lines.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("line") + 1), F.lit(0))).first()
    tasks = max(1, -(-rows // rows_per_file), -(-size // bytes_per_file))
    out = with_arrival(lines).repartitionByRange(tasks, "partition", "arrival").sortWithinPartitions("partition", "arrival")
    version = (snapshots.latest_version(spark, root) or 0) + 1
    out.write.mode("overwrite").option("maxRecordsPerFile", rows_per_file).partitionBy("partition").parquet(
        snapshots.version_path(root, version)
    )
    return read_compacted(spark, root)


def read_compacted(spark: SparkSession, root: str) -> DataFrame:
    df = snapshots.read_latest(spark, root)
    return df.select("partition", "arrival", "line")
