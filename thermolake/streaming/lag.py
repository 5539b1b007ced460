"""Follow, per partition, how far landed messages trail published ones.

Messages and landed files arrive as two streams, in any order. A stateful join
pairs every message with the files that cover its offset, and with the commits
of its own minute that came after it. Equal keys of the join are blocks of
offsets and minutes, so a busy partition is spread over many tasks. Each
micro-batch only saves maxima per commit, and a maximum stays the same if rows
come late, in another order or twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermolake.functions.timestamps import seconds_between
from thermolake.sources import snapshots

#: Offsets in a block of the join.
BLOCK = 1 << 12
FILE_SCHEMA = "file_name string, partition int, first_offset bigint, last_offset bigint, lines bigint, committed_at timestamp_ntz"
_MATCHES = "partition int, committed_at timestamp_ntz, kind string, published timestamp_ntz"
_SEEN = "partition int, committed_at timestamp_ntz, minute timestamp_ntz, published timestamp_ntz"


def _minute(name: str):
    return F.date_trunc("minute", name).cast("timestamp_ntz")


def _by_place(offsets, time: str):
    """Keys to join on: a block for each of the offsets, and a minute."""
    blocks = F.transform(offsets, lambda b: F.struct(F.lit("offset").alias("kind"), b.cast("string").alias("place")))
    return F.explode(F.concat(blocks, F.array(F.struct(F.lit("time").alias("kind"), _minute(time).cast("string").alias("place")))))


def _matches(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Publish times that count for a commit: ``kind`` is offset for landed messages, time for those of its minute."""
    m = messages.select("partition", "offset", "published", _by_place(F.array(F.floor(F.col("offset") / BLOCK)), "published").alias("at"))
    covered = F.sequence(F.floor(F.col("first_offset") / BLOCK), F.floor(F.greatest("first_offset", "last_offset") / BLOCK))
    f = files.select("partition", "first_offset", "last_offset", "committed_at", _by_place(covered, "committed_at").alias("at"))
    counts = F.when(F.col("m.at.kind") == "offset", F.col("m.offset").between(F.col("f.first_offset"), F.col("f.last_offset"))).otherwise(
        F.col("m.published") <= F.col("f.committed_at")
    )
    same = (F.col("m.partition") == F.col("f.partition")) & (F.col("m.at") == F.col("f.at"))
    return m.alias("m").join(f.alias("f"), same & counts).select("f.partition", "f.committed_at", "m.at.kind", "m.published")


class LandingLag:
    """The lag of one landing, kept under ``root``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def run(self, messages: DataFrame, files: DataFrame, drain: bool = True, trigger_seconds: int = 60) -> None:
        """Take in both streams; a run with the same ``root`` resumes after a stop.

        ``drain`` takes in what is there and stops. Otherwise both queries go
        on in the background. The join keeps an offset and a time of every
        message; the RocksDB state store keeps them on disk.
        """
        messages = messages.select("partition", "offset", F.col("published_at").cast("timestamp_ntz").alias("published"))
        files = files.filter(F.col("committed_at").isNotNull()).withColumn("committed_at", F.col("committed_at").cast("timestamp_ntz"))
        none = F.lit(None).cast("timestamp_ntz")
        commits = files.select("partition", "committed_at", none.alias("minute"), none.alias("published"))
        seen = commits.unionByName(messages.select("partition", none.alias("committed_at"), _minute("published").alias("minute"), "published"))
        queries = []
        for name, rows in (("matches", _matches(messages, files)), ("seen", seen)):
            writer = rows.writeStream.option("checkpointLocation", f"{self.root}/checkpoints/{name}").foreachBatch(self._save(name))
            writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=f"{trigger_seconds} seconds")
            queries.append(writer.start())
        for query in queries if drain else []:
            query.awaitTermination()

    def _save(self, name: str):
        def save(batch: DataFrame, number: int) -> None:
            keys = [c for c in batch.columns if c != "published"]
            snapshots.write_version(batch.groupBy(*keys).agg(F.max("published").alias("published")), f"{self.root}/{name}", number)

        return save

    def _saved(self, spark: SparkSession, name: str, schema: str) -> DataFrame:
        versions = snapshots.complete_versions(spark, f"{self.root}/{name}")
        return spark.read.schema(schema).parquet(*versions) if versions else spark.createDataFrame([], schema)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per partition and commit time, from all that was taken in so far.

        ``newest_published`` is the latest publish time up to the commit, and
        the lags are how many seconds the newest landed message was older than
        that, before and after the commit.
        """
        matches, seen = self._saved(spark, "matches", _MATCHES), self._saved(spark, "seen", _SEEN)
        found = matches.groupBy("partition", "committed_at").agg(
            F.max(F.when(F.col("kind") == "offset", F.col("published"))).alias("landed"),
            F.max(F.when(F.col("kind") == "time", F.col("published"))).alias("in_minute"),
        )
        commits = seen.filter("committed_at is not null").select("partition", "committed_at").distinct().join(found, ["partition", "committed_at"], "left")
        # A minute counts as a whole once it is over; one row per minute and partition.
        over = F.col("minute") + F.expr("interval 1 minute")
        minutes = seen.filter("minute is not null").groupBy("partition", over.alias("at")).agg(F.max("published").alias("published"))
        timeline = minutes.withColumn("step", F.lit(0)).unionByName(
            commits.withColumn("at", F.col("committed_at")).withColumn("step", F.lit(1)), allowMissingColumns=True
        )
        before = Window.partitionBy("partition").orderBy("at", "step").rowsBetween(Window.unboundedPreceding, -1)
        with_newest = timeline.select(
            "partition", "committed_at", F.greatest(F.max("published").over(before), "in_minute").alias("newest_published"),
            F.max("landed").over(before).alias("landed_before"), "landed",
        ).filter("committed_at is not null")
        newest = F.col("newest_published")
        return with_newest.select(
            "partition", "committed_at", "newest_published", seconds_between(F.col("landed_before"), newest).alias("lag_before_seconds"),
            seconds_between(F.greatest("landed_before", "landed"), newest).alias("lag_after_seconds"),
        )


# Reference SQL (DuckDB), over the tables registered under their own names.

LANDING_LAG_SQL = """
WITH f AS (SELECT * FROM landed_files WHERE committed_at IS NOT NULL),
c AS (SELECT DISTINCT "partition", committed_at FROM f),
l AS (SELECT f."partition", f.committed_at, max(t.published_at) AS landed
      FROM f JOIN topic_messages t ON f."partition" = t."partition" AND t."offset" BETWEEN f.first_offset AND f.last_offset GROUP BY 1, 2),
n AS (SELECT c."partition", c.committed_at, max(t.published_at) AS newest
      FROM c LEFT JOIN topic_messages t ON c."partition" = t."partition" AND t.published_at <= c.committed_at GROUP BY 1, 2),
s AS (SELECT n.*, max(landed) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before, max(landed) OVER w AS after
      FROM n LEFT JOIN l USING ("partition", committed_at) WINDOW w AS (PARTITION BY n."partition" ORDER BY n.committed_at))
SELECT "partition", committed_at, newest AS newest_published,
       CAST(floor((epoch_us(newest) - epoch_us(before)) / 1000000) AS BIGINT) AS lag_before_seconds,
       CAST(floor((epoch_us(newest) - epoch_us(after)) / 1000000) AS BIGINT) AS lag_after_seconds
FROM s"""
