"""Land the topic into the raw zone with a checkpointed stream.

Messages are copied as opaque text with their partition and offset, so the
arrival order survives landing. ``drain=True`` lands the backlog and stops
(``availableNow``); a restart with the same checkpoint resumes where the last
run committed, so nothing is lost and nothing is landed twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.plans.diagnostics import EmptyRawZone


def land(
    messages: DataFrame,
    zone: str,
    checkpoint: str,
    records_per_file: int = 100_000,
    drain: bool = True,
    roll_seconds: int = 60,
):
    """Append every message (partition, offset, value) to the zone, stored by partition.

    Files roll at ``records_per_file`` records or, when running continuously,
    at each ``roll_seconds`` trigger.
    """
    writer = (
        messages.select("partition", "offset", "value")
        .writeStream.format("parquet")
        .option("path", zone)
        .option("checkpointLocation", checkpoint)
        .option("maxRecordsPerFile", records_per_file)
        .partitionBy("partition")
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if drain else writer.trigger(processingTime=f"{roll_seconds} seconds")
    query = writer.start()
    if drain:
        query.awaitTermination()
    return query


def read_landed(spark: SparkSession, zone: str) -> DataFrame:
    """The landed messages; fails if nothing has landed."""
    landed = spark.read.parquet(zone).select("partition", "offset", "value")
    if landed.isEmpty():
        raise EmptyRawZone(f"nothing landed in {zone}")
    return landed
