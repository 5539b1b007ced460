"""Compare what was sent to the topic with what the landing stream wrote.

Files cover ranges of offsets. Instead of joining every message to every file,
the messages and the ends of all ranges are put in one order of offsets. A
running sum of range starts less range ends then tells how many files cover a
message, and a running count of messages tells how many a file should hold.

One partition may hold most of the topic, so the running sums are taken within
blocks of offsets, and a small table with one row per block adds what the
earlier blocks hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Offsets in a block; the messages of a block are summed in one task.
BLOCK = 1 << 18


def _in_order(messages: DataFrame, files: DataFrame, block: int) -> DataFrame:
    """Messages and both ends of every file's range, with the sums up to each of them.

    ``step`` sorts what lies at one offset: starts, then the message, then
    ends. ``cover`` is the number of open ranges and ``seen`` that of messages.
    """
    sent = messages.select(
        "partition", F.col("offset").alias("at"), F.lit(1).alias("step"), F.lit(0).alias("opens"), F.lit(1).alias("sent"),
        F.lit(None).cast("string").alias("file_name"), F.lit(None).cast("bigint").alias("lines"),
    )
    # A range that ends before it starts covers nothing: it closes just before it opens.
    end = F.greatest("last_offset", F.col("first_offset") - 1)
    ends = F.array(
        F.struct(F.col("first_offset").alias("at"), F.lit(0).alias("step"), F.lit(1).alias("opens")),
        F.struct(end.alias("at"), F.lit(2).alias("step"), F.lit(-1).alias("opens")),
    )
    ranges = files.select("partition", "file_name", "lines", F.explode(ends).alias("e")).select(
        "partition", "e.*", F.lit(0).alias("sent"), "file_name", "lines"
    )
    placed = sent.unionByName(ranges).withColumn("block", F.floor(F.col("at") / block))
    so_far = Window.partitionBy("partition", "block").orderBy("at", "step").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    blocks = placed.groupBy("partition", "block").agg(F.sum("opens").alias("opens"), F.sum("sent").alias("sent"))
    earlier = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        "partition", "block", F.coalesce(F.sum("opens").over(earlier), F.lit(0)).alias("open_before"),
        F.coalesce(F.sum("sent").over(earlier), F.lit(0)).alias("seen_before"),
    )
    summed = placed.withColumn("cover", F.sum("opens").over(so_far)).withColumn("seen", F.sum("sent").over(so_far))
    return summed.join(before, ["partition", "block"]).select(
        "partition", "at", "step", "file_name", "lines",
        (F.col("cover") + F.col("open_before")).alias("cover"), (F.col("seen") + F.col("seen_before")).alias("seen"),
    )


def reconcile_landing(messages: DataFrame, files: DataFrame, block: int = BLOCK) -> DataFrame:
    """Per partition: messages sent, missing and landed more than once, and files whose line count is wrong.

    A file counts once it is committed. Offsets may have gaps, so messages are
    counted, never differences of offsets. ``first_missing`` is the smallest
    offset that no file covers, and a partition is ``complete`` if nothing is
    missing and no file is wrong.
    """
    counted = files.filter(F.col("committed_at").isNotNull()).select("partition", "file_name", "first_offset", "last_offset", "lines")
    message, cover = F.col("step") == 1, F.col("cover")
    missing = message & (cover == 0)
    # One row per file, and one for all messages of a partition.
    per_file = _in_order(messages.select("partition", "offset"), counted, block).groupBy("partition", "file_name").agg(
        F.count(F.when(message, 1)).alias("sent"),
        F.count(F.when(missing, 1)).alias("missing"),
        F.min(F.when(missing, F.col("at"))).alias("first_missing"),
        F.count(F.when(message & (cover > 1), 1)).alias("repeated"),
        F.sum(F.when(F.col("step") == 2, F.col("seen")).when(F.col("step") == 0, -F.col("seen"))).alias("covered"),
        F.max("lines").alias("lines"),
    )
    wrong = F.col("file_name").isNotNull() & ~F.col("covered").eqNullSafe(F.col("lines"))
    totals = per_file.groupBy("partition").agg(
        F.sum("sent").alias("sent"), F.sum("missing").alias("missing"), F.min("first_missing").alias("first_missing"),
        F.sum("repeated").alias("repeated"), F.count(F.when(wrong, 1)).alias("wrong_files"),
    )
    return totals.withColumn("complete", (F.col("missing") == 0) & (F.col("wrong_files") == 0))


# Reference SQL (DuckDB), over the tables registered under their own names.

RECONCILE_LANDING_SQL = """
WITH f AS (SELECT * FROM landed_files WHERE committed_at IS NOT NULL),
m AS (SELECT t."partition", t."offset", count(f.file_name) AS files
      FROM topic_messages t LEFT JOIN f ON f."partition" = t."partition" AND t."offset" BETWEEN f.first_offset AND f.last_offset
      GROUP BY 1, 2),
w AS (SELECT f."partition", f.file_name, f.lines, count(t."offset") AS covered
      FROM f LEFT JOIN topic_messages t ON f."partition" = t."partition" AND t."offset" BETWEEN f.first_offset AND f.last_offset
      GROUP BY 1, 2, 3),
p AS (SELECT "partition" FROM topic_messages UNION SELECT "partition" FROM f)
SELECT p."partition", coalesce(sent, 0) AS sent, coalesce(missing, 0) AS missing, first_missing, coalesce(repeated, 0) AS repeated,
       coalesce(wrong_files, 0) AS wrong_files, coalesce(missing, 0) = 0 AND coalesce(wrong_files, 0) = 0 AS complete
FROM p
LEFT JOIN (SELECT "partition", count(*) AS sent, count(*) FILTER (files = 0) AS missing, min("offset") FILTER (files = 0) AS first_missing,
                  count(*) FILTER (files > 1) AS repeated FROM m GROUP BY 1) USING ("partition")
LEFT JOIN (SELECT "partition", count(*) FILTER (covered <> lines) AS wrong_files FROM w GROUP BY 1) USING ("partition")"""
