"""The readings topic: publishing rows as JSON messages and subscribing to them.

Without a broker, a topic is a message folder: Parquet files of
``(partition, offset, key, value, published_at, topic)``. With
``fmt="kafka"`` the same functions use Spark's Kafka source and sink; the
options pass straight through (that path needs the Kafka connector on the
classpath).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.sources.clean_zone import read_csv_export
from thermolake.sources.files import exists

MESSAGE_SCHEMA = (
    "partition int, offset bigint, key string, value string, published_at timestamp_ntz, topic string"
)

def encode_rows(rows: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One JSON object per row: every field (default: every column) as a JSON string, null fields as JSON null."""
    fields = fields or rows.columns
    value = F.to_json(F.struct(*[F.col(c).cast("string").alias(c) for c in fields]), {"ignoreNullFields": "false"})
    return rows.withColumn("value", value)


def publish(
    rows: DataFrame,
    topic_path: str,
    order: str = "line_no",
    partitions: int = 12,
    topic: str = "home_readings",
    fmt: str = "folder",
    options: dict[str, str] | None = None,
) -> int:
    """Publish every row as one unkeyed message; returns the number of messages sent.

    The message holds all columns but ``order``, which gives the arrival order.
    In a message folder, offsets continue after the highest offset already
    there, and within a partition they rise with ``order``.
    """
    spark = rows.sparkSession
    encoded = encode_rows(rows, [c for c in rows.columns if c != order])
    if fmt == "kafka":
        out = encoded.select(F.lit(None).cast("string").alias("key"), "value")
        out.write.format("kafka").options(**(options or {})).option("topic", topic).save()
        return out.count()
    base = 0
    if exists(spark, topic_path):
        top = spark.read.parquet(topic_path).agg(F.max("offset")).collect()[0][0]
        base = 0 if top is None else top + 1
    messages = encoded.select(
        F.pmod(F.col(order), F.lit(partitions)).cast("int").alias("partition"),
        (F.lit(base) + F.col(order)).cast("bigint").alias("offset"),
        F.lit(None).cast("string").alias("key"),
        "value",
        F.localtimestamp().alias("published_at"),
        F.lit(topic).alias("topic"),
    )
    from pyspark.sql import Observation

    sent = Observation("sent")
    messages.observe(sent, F.count(F.lit(1)).alias("messages")).write.mode("append").parquet(topic_path)
    return int(sent.get["messages"])


def publish_export(spark: SparkSession, csv_path: str, topic_path: str, **options) -> int:
    """Publish every row of a headed CSV export in file order, its fields as they are; returns the number of messages sent."""
    return publish(read_csv_export(spark, csv_path), topic_path, order="row_order", **options)


def subscribe(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    glob: str | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Stream the topic from its earliest message, values as opaque text."""
    if fmt == "kafka":
        raw = spark.readStream.format("kafka").options(**(options or {})).option("startingOffsets", "earliest").load()
        return raw.select(
            "partition", "offset", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            F.col("timestamp").cast("timestamp_ntz").alias("published_at"), "topic",
        )
    reader = spark.readStream.schema(MESSAGE_SCHEMA).format(fmt)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.load(path)
