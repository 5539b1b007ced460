"""The typed readings table: validated reloads and key-based merges.

A reload parses the clean zone into a staging copy first, which forces every
field through the typed parser, then checks the primary key on the staged
rows. Only when both pass are the table's rows replaced, so a bad input never
empties the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.schema import KEY, READING_DDL
from thermolake.sources.clean_zone import read_clean_csv
from thermolake.sources.partitioned import DayTable, with_day


class KeyViolation(ValueError):
    """Rows would break the primary key (home, timestamp)."""


def key_violations(rows: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Keys with a null part or more than one row, with their row counts."""
    key = key or KEY
    null_part = F.lit(False)
    for k in key:
        null_part = null_part | F.col(k).isNull()
    return rows.groupBy(*key).agg(F.count(F.lit(1)).alias("rows")).filter(null_part | (F.col("rows") > 1))


def check_key(rows: DataFrame, key: list[str] | None = None) -> None:
    bad = key_violations(rows, key).limit(5).collect()
    if bad:
        raise KeyViolation(f"primary key violated, e.g. {[tuple(r) for r in bad]}")


def create_table(spark: SparkSession, name: str, location: str) -> None:
    """Create the readings table if it is missing; an existing table keeps its rows."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({READING_DDL}) USING parquet LOCATION '{location}'")


def load_clean_zone(spark: SparkSession, clean_path: str, staging_path: str, name: str, location: str) -> DataFrame:
    """Replace the table's rows with the clean zone after parsing and key checks succeed."""
    parsed = read_clean_csv(spark, clean_path)
    parsed.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    check_key(staged)
    create_table(spark, name, location)
    staged.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    spark.catalog.refreshTable(name)
    return spark.table(name)


def merge_readings(table: DataFrame, batch: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Upsert: batch rows replace table rows of the same key or are added; other rows stay."""
    key = key or KEY
    check_key(batch, key)
    kept = table.join(batch.select(*key), key, "left_anti")
    return kept.unionByName(batch.select(*table.columns))


def merge_by_day(spark: SparkSession, table: DayTable, batch: DataFrame, number: int, stage: str) -> None:
    """Upsert a batch into a table partitioned by reading day; only the days it touches are read and replaced.

    Rows of the batch with the greatest ``number`` win, so running a merge
    again changes nothing. The new days are complete in ``stage`` before any
    stored day is replaced, and a merge that was stopped is finished from there.
    """
    if table.staged(spark, stage) is None:
        check_key(batch)
        numbered = with_day(batch).withColumn("batch", F.lit(number))
        merged = table.merged_days(spark, numbered, KEY, ["batch"])
        table.stage(merged, stage)
        table.seal(spark, merged.schema, stage)
    staged = table.staged(spark, stage)
    if not staged.isEmpty():
        table.replace_days(staged)
    table.drop_stage(spark, stage)


def load_clean_zone_jdbc(
    spark: SparkSession, clean_path: str, staging_path: str, url: str, table: str, properties: dict[str, str]
) -> None:
    """Replace a database table's rows with the clean zone over JDBC, after the same parse and key checks.

    The rows are parsed and key-checked from a staging copy first; the table
    is then truncated and reloaded in batches (``truncate`` keeps its schema
    and primary key).
    """
    parsed = read_clean_csv(spark, clean_path)
    parsed.write.mode("overwrite").parquet(staging_path)
    staged = spark.read.parquet(staging_path)
    check_key(staged)
    (
        staged.write.format("jdbc").mode("overwrite").option("url", url).option("dbtable", table)
        .option("truncate", "true").option("batchsize", "10000").options(**properties).save()
    )
