"""Versioned Parquet snapshots of a table, for jobs that replace or merge rows.

Each version is written in full to its own folder ``v=<number>``; a version
counts once Spark's ``_SUCCESS`` marker is there. Readers take the newest
complete version, so a failed or interrupted write never hides the previous
table, and rewriting one version number is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from thermolake.sources.files import exists, list_dirs


def _versions(spark: SparkSession, root: str) -> list[int]:
    out = []
    for name in list_dirs(spark, root):
        if name.startswith("v=") and exists(spark, f"{root}/{name}/_SUCCESS"):
            out.append(int(name[2:]))
    return sorted(out)


def latest_version(spark: SparkSession, root: str) -> int | None:
    versions = _versions(spark, root)
    return versions[-1] if versions else None


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Folders of all complete versions, oldest first, for tables whose versions add to each other."""
    return [version_path(root, version) for version in _versions(spark, root)]


def version_path(root: str, version: int) -> str:
    return f"{root}/v={version:012d}"


def has_version(spark: SparkSession, root: str, version: int) -> bool:
    return exists(spark, f"{version_path(root, version)}/_SUCCESS")


def read_latest(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame | None:
    v = latest_version(spark, root)
    if v is None:
        if schema is None:
            return None
        return spark.createDataFrame([], schema)
    return spark.read.parquet(version_path(root, v))


def read_before(spark: SparkSession, root: str, version: int) -> DataFrame | None:
    """The newest complete version older than ``version``, or None."""
    older = [v for v in _versions(spark, root) if v < version]
    return spark.read.parquet(version_path(root, older[-1])) if older else None


def write_version(df: DataFrame, root: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, version))
