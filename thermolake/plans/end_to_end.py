"""The whole chain as one Spark application.

CSV export -> messages on the topic -> landed raw zone (checkpointed stream)
-> landing check -> validation and last-arrival dedup -> sorted clean CSV ->
parsed, key-checked reload of the typed table -> six reports -> text report.

Arrival order is the export's line order: messages get offsets that rise with
the line, so the cleaner orders arrivals by offset.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.operators.cleaning import clean_messages
from thermolake.plans.report import report_lines, write_report
from thermolake.sources.clean_zone import write_clean_csv
from thermolake.sources.topic import publish_export, subscribe
from thermolake.sources.warehouse import load_clean_zone
from thermolake.streaming.landing import land, read_landed


@dataclass
class ChainResult:
    sent: int
    landed_per_partition: DataFrame
    table: DataFrame
    report: DataFrame
    report_path: str


def landed_counts(landed: DataFrame) -> DataFrame:
    """Rows per landed partition (the landing itself fails when nothing landed)."""
    return landed.groupBy("partition").agg(F.count(F.lit(1)).alias("rows"))


def run_chain(
    spark: SparkSession, csv_path: str, work: str, table: str = "sensor_data", partitions: int = 12
) -> ChainResult:
    """Run every stage over the export at ``csv_path``, keeping all state under ``work``."""
    sent = publish_export(spark, csv_path, f"{work}/topic", partitions=partitions)
    land(subscribe(spark, f"{work}/topic"), f"{work}/raw", f"{work}/checkpoints/landing")
    landed = read_landed(spark, f"{work}/raw")
    arrived = landed.count()
    if arrived != sent:
        raise RuntimeError(f"{sent} messages were sent, but {arrived} landed")
    counts = landed_counts(landed)
    clean = clean_messages(landed, arrival=["offset"])
    write_clean_csv(clean, f"{work}/clean")
    loaded = load_clean_zone(spark, f"{work}/clean", f"{work}/staging", table, f"{work}/warehouse/{table}")
    lines = report_lines(loaded)
    write_report(lines, f"{work}/report")
    return ChainResult(sent, counts, loaded, lines, f"{work}/report")
