"""Named Parquet tables in one folder: ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.session import configure
from thermolake.sources.files import is_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table in a session with the recommended settings; column pruning and filters reach the Parquet scan."""
    return configure(spark).read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str, schema: str) -> DataFrame:
    """Stream one table from its first row, whether it is a single file or a folder of part files."""
    reader = configure(spark).readStream.schema(schema)
    path = table_path(folder, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    # A stream reads folders only, so a single file is picked from its folder by name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
