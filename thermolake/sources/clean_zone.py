"""The clean zone: sorted, headerless CSV of readings, read back by position with fixed types.

Each line holds 14 fields: home, the reading time as ``yyyy-MM-dd HH:mm:ss``
(with a fraction only when non-zero) and the 12 measures as plain decimal
text, with an empty field for null. Lines are sorted by home, then time; the
sort is a range-partitioned shuffle, so the files of the zone are in order by
name and each file is sorted.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.schema import HOME, MEASURES, READING_SCHEMA, TS

TS_FORMAT = "yyyy-MM-dd HH:mm:ss[.SSSSSS]"


#: Home names are kept as they are, padding included.
_CSV = {
    "header": "false", "nullValue": "", "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def _on_one_line(text: Column) -> Column:
    """Text with line breaks and backslashes written as backslash escapes."""
    for plain, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(escaped))
    return text


def _as_written(text: Column) -> Column:
    """The text before ``_on_one_line``."""
    parts = F.split(text, r"\\\\")
    return F.array_join(F.transform(parts, lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))), "\\")


def as_text_fields(readings: DataFrame) -> DataFrame:
    """Every field as text on one line, in the fixed order; decimals in plain notation."""
    return readings.select(
        _on_one_line(F.col(HOME)).alias(HOME), F.col(TS).cast("string").alias(TS), *[F.col(m).cast("string").alias(m) for m in MEASURES]
    )


def write_clean_csv(readings: DataFrame, path: str) -> None:
    """Overwrite the clean zone with the readings, sorted by home then time."""
    (
        as_text_fields(readings.orderBy(HOME, TS))
        .write.mode("overwrite")
        .options(**_CSV)
        .option("emptyValue", "")
        .csv(path)
    )


def read_clean_csv(spark: SparkSession, path: str) -> DataFrame:
    """Parse the clean zone by position into typed columns; a bad field fails the job."""
    rows = (
        spark.read.schema(READING_SCHEMA)
        .options(**_CSV)
        .option("mode", "FAILFAST")
        .option("timestampNTZFormat", TS_FORMAT)
        .option("enforceSchema", "true")
        .csv(path)
    )
    return rows.withColumn(HOME, _as_written(F.col(HOME)))


def read_csv_export(spark: SparkSession, path: str) -> DataFrame:
    """Read a headed CSV export with every field as text, keeping the file order.

    Quoted fields may hold commas, quotes and line breaks. ``""`` is an empty
    text, and a field without anything is null. ``row_order`` rises
    from row to row and from file to file in order of their names; each file is
    read by one task, and files are read side by side.
    """
    df = (
        spark.read.option("header", "true")
        .option("inferSchema", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("nullValue", "\0")  # the default would read "" as null
        .csv(path)
    )
    names = sorted(unquote(file.rsplit("/", 1)[-1]) for file in df.inputFiles())
    files = spark.createDataFrame(list(enumerate(names)), "__rank long, __file string")
    # The low 33 bits of the id count a task's rows.
    rows = df.select("*", F.col("_metadata.file_name").alias("__file"), F.monotonically_increasing_id().alias("__row"))
    order = F.shiftleft("__rank", 33) + F.col("__row").bitwiseAND(F.lit((1 << 33) - 1))
    return rows.join(F.broadcast(files), "__file").select(*df.columns, order.alias("row_order"))


def shortest_decimal_text(col) -> "F.Column":
    """Shortest text that reads back as the same double, with a fractional digit and no exponent."""
    d = col.cast("double")
    s = d.cast("string")
    plain = F.regexp_replace(F.regexp_replace(d.cast("decimal(38,20)").cast("string"), "0+$", ""), r"\.$", ".0")
    return F.when(s.contains("E"), plain).otherwise(s)


def canonical_lines(readings: DataFrame) -> DataFrame:
    """One canonical clean-CSV line per complete reading: numbers normalised so 21 becomes 21.0."""
    complete = readings
    for m in MEASURES:
        complete = complete.filter(F.col(m).isNotNull())
    line = F.concat_ws(
        ",", F.col(HOME), F.date_format(TS, "yyyy-MM-dd HH:mm:ss"), *[shortest_decimal_text(F.col(m)) for m in MEASURES]
    )
    return complete.select(HOME, TS, line.alias("line"))


# Reference SQL (DuckDB): exporting and parsing back loses nothing, so the
# round trip equals the readings table itself.
ROUNDTRIP_SQL = "SELECT * FROM sensor_data"
