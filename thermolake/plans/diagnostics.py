"""Diagnostics of the topic and the raw zone: outcomes, lateness, repeats, skew and drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.functions.messages import object_keys, with_body
from thermolake.functions.text import is_blank
from thermolake.functions.timestamps import parse_reading_time, seconds_between
from thermolake.operators.cleaning import tag_raw_lines, txt_files
from thermolake.operators.validation import tag_messages
from thermolake.schema import HOME, MEASURES, MESSAGE_FIELDS, REASONS, TS


class EmptyRawZone(RuntimeError):
    """The raw zone is missing or holds no line in a finished file."""


def _stage_table(spark: SparkSession, stages: list[str], counts: DataFrame) -> DataFrame:
    names = spark.createDataFrame([(s, i) for i, s in enumerate(stages)], "stage string, pos int")
    # a fixed list of stage names: bounded, broadcast
    return (
        F.broadcast(names)
        .join(counts, "stage", "left")
        .select("stage", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"), "pos")
        .orderBy("pos")
        .drop("pos")
    )


def _outcome_counts(tagged: DataFrame, total_label: str) -> DataFrame:
    """Counts per outcome, the total, and the unique valid keys, from one pass over the tagged rows.

    Unique readings are the distinct (home, instant) keys among valid rows,
    which is exactly the row count of the cleaned output.
    """
    outcome = F.coalesce(F.col("reason"), F.lit("valid"))
    key = F.when(F.col("reason").isNull(), F.struct(F.col(HOME), F.col("ts")))
    per = tagged.groupBy(outcome.alias("stage")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(key).alias("unique")
    )
    return per.select(
        F.explode(
            F.array(
                F.struct(F.col("stage"), F.col("rows")),
                F.struct(F.lit(total_label).alias("stage"), F.col("rows")),
                F.struct(F.lit("unique").alias("stage"), F.col("unique").alias("rows")),
            )
        ).alias("s")
    ).groupBy("s.stage").agg(F.sum("s.rows").alias("rows"))


def reject_reason_counts(lines: DataFrame) -> DataFrame:
    """Raw lines by validation outcome, plus the unique readings that remain."""
    counts = _outcome_counts(tag_raw_lines(lines), "lines")
    return _stage_table(lines.sparkSession, ["lines", *REASONS, "valid", "unique"], counts)


def stage_counts(messages: DataFrame) -> DataFrame:
    """Topic messages through each stage: received, each rejection reason, valid and unique."""
    counts = _outcome_counts(tag_messages(messages), "messages")
    return _stage_table(messages.sparkSession, ["messages", *REASONS, "valid", "unique"], counts)


def tag_reject_reason(lines: DataFrame) -> DataFrame:
    """Every line of a finished raw file with its first failing rule, or null."""
    return tag_raw_lines(lines).select("partition", "file_name", "line_no", "reason")


def landing_check(lines: DataFrame) -> DataFrame:
    """Files and lines per partition of the raw zone; fails when no finished file holds a line."""
    counted = txt_files(lines)
    per = counted.groupBy("partition").agg(
        F.count_distinct("file_name").alias("files"), F.count(F.lit(1)).alias("lines")
    )
    rows = per.collect()
    if not rows or sum(r["lines"] for r in rows) == 0:
        raise EmptyRawZone("the raw zone holds no line in a finished .txt file")
    return lines.sparkSession.createDataFrame(rows, "partition int, files bigint, lines bigint")


def raw_file_inventory(lines: DataFrame) -> DataFrame:
    """Every raw file with its lines, blank lines, and whether the cleaner ignores it."""
    return lines.groupBy("file_name").agg(
        F.first("partition").alias("partition"),
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank(F.col("line")), F.lit(1))).alias("blank_lines"),
    ).select("file_name", "partition", "lines", "blank_lines", (~F.col("file_name").endswith(".txt")).alias("ignored"))


def _keyed_messages(messages: DataFrame) -> DataFrame:
    """Messages that pass the blank, malformed_json, missing_key and bad_key rules."""
    tagged = tag_messages(messages)
    return tagged.filter(
        F.col("reason").isNull() | F.col("reason").isin("missing_measure", "non_numeric")
    )


def late_arrivals(messages: DataFrame, min_seconds: int = 900) -> DataFrame:
    """Messages published more than ``min_seconds`` after the reading they carry."""
    keyed = _keyed_messages(messages)
    late = keyed.select(
        "partition", "offset", HOME, F.col("ts").alias(TS),
        seconds_between(F.col("ts"), F.col("published_at").cast("timestamp_ntz")).alias("lateness_seconds"),
    )
    return late.filter(F.col("lateness_seconds") > min_seconds)


def lateness(messages: DataFrame) -> DataFrame:
    """Publish lateness in whole seconds of every message with a usable key."""
    keyed = _keyed_messages(messages)
    return keyed.select(
        "partition", "offset",
        seconds_between(F.col("ts"), F.col("published_at").cast("timestamp_ntz")).alias("lateness_seconds"),
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Message texts delivered more than once, with their first arrival and number of copies."""
    texts = messages.filter(F.col("value").isNotNull() & ~is_blank(F.col("value")))
    grouped = texts.groupBy("value").agg(
        F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.filter(F.col("copies") > 1).select("first.partition", "first.offset", "copies")


def conflicting_readings(messages: DataFrame) -> DataFrame:
    """Readings sent more than once with different values, and the arrival the last-wins rule keeps."""
    valid = tag_messages(messages).filter(F.col("reason").isNull())
    return (
        valid.groupBy(HOME, F.col("ts").alias(TS))
        .agg(
            F.count(F.lit(1)).alias("versions"),
            F.count_distinct(F.struct(*MEASURES)).alias("distinct_versions"),
            F.max(F.struct("partition", "offset")).alias("winner"),
        )
        .filter(F.col("distinct_versions") > 1)
        .select(HOME, TS, "versions", "distinct_versions",
                F.col("winner.partition").alias("winner_partition"), F.col("winner.offset").alias("winner_offset"))
    )


def extra_field_census(messages: DataFrame) -> DataFrame:
    """How many decodable messages carry each top-level field name."""
    decodable = with_body(messages.select("value")).filter(F.col("__body").isNotNull())
    names = decodable.select(F.explode(object_keys(F.col("value"))).alias("field"))
    return names.groupBy("field").agg(F.count(F.lit(1)).alias("messages")).withColumn(
        "expected", F.col("field").isin(*MESSAGE_FIELDS)
    )


def key_body_mismatch(messages: DataFrame) -> DataFrame:
    """Decodable messages whose topic key is missing or differs from the body's home."""
    staged = with_body(messages.select("partition", "offset", "key", "value"), name="__b").filter(
        F.col("__b").isNotNull()
    )
    home_v = F.col("__b").getField(HOME)
    home = F.when(F.schema_of_variant(home_v) == F.lit("STRING"), home_v.cast("string"))
    out = staged.select("partition", "offset", "key", home.alias(HOME))
    return out.filter(F.col("key").isNull() | F.col(HOME).isNull() | (F.col("key") != F.col(HOME)))


def partition_load(messages: DataFrame) -> DataFrame:
    """Per topic partition: volume, key spread, offset and publish-time range."""
    return messages.groupBy("partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("key").alias("keys"),
        F.count(F.when(F.col("key").isNull(), F.lit(1))).alias("null_keys"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstones"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.min(F.col("published_at").cast("timestamp_ntz")).alias("first_published"),
        F.max(F.col("published_at").cast("timestamp_ntz")).alias("last_published"),
    )


def hourly_message_volume(messages: DataFrame) -> DataFrame:
    """Messages, tombstones and UTF-8 bytes per partition and publish hour."""
    hour = F.date_trunc("hour", F.col("published_at").cast("timestamp_ntz")).cast("timestamp_ntz")
    return messages.groupBy("partition", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("value").isNull(), F.lit(1))).alias("tombstones"),
        F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("bytes"),
    )


def primary_key_violations(rows: DataFrame) -> DataFrame:
    """Candidate keys of the CSV export that would break the primary key: null parts or repeats."""
    home = F.when(F.col(HOME) != F.lit(""), F.col(HOME))
    ts = parse_reading_time(F.col(TS))
    keys = rows.select(home.alias(HOME), ts.alias(TS))
    return (
        keys.groupBy(HOME, TS)
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(F.col(HOME).isNull() | F.col(TS).isNull() | (F.col("rows") > 1))
    )



# Reference SQL (DuckDB) for the diagnostics that need no JSON decoding, over
# the tables registered under their own names.

_STRIP = r"regexp_replace({x}, '^\s+|\s+$', '', 'g')"
_TS_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[ T]([0-9]{2}:[0-9]{2}:[0-9]{2})(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?$"
_NUM_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _ts_sql(x: str) -> str:
    s = _STRIP.format(x=x)

    def part(n: int) -> str:
        return "regexp_extract(" + s + ", '" + _TS_PATTERN + "', " + str(n) + ")"

    frac = f"rpad(substr({part(3)}, 2, 6), 6, '0')"
    return (
        f"(CASE WHEN regexp_matches({s}, '{_TS_PATTERN}') THEN "
        f"try_strptime({part(1)} || ' ' || {part(2)}, '%Y-%m-%d %H:%M:%S')"
        f" + to_microseconds(CAST({frac} AS BIGINT)) END)"
    )


def _num_sql(x: str) -> str:
    s = _STRIP.format(x=x)
    return f"(CASE WHEN regexp_matches({s}, '{_NUM_PATTERN}') THEN TRY_CAST({s} AS DECIMAL(28,15)) END)"


PARTITION_LOAD_SQL = """
SELECT "partition", count(*) AS messages, count(DISTINCT key) AS keys, count(*) - count(key) AS null_keys,
       count(*) - count(value) AS tombstones, min("offset") AS min_offset, max("offset") AS max_offset,
       min(published_at) AS first_published, max(published_at) AS last_published
FROM topic_messages GROUP BY 1"""

HOURLY_MESSAGE_VOLUME_SQL = """
SELECT "partition", date_trunc('hour', published_at) AS hour, count(*) AS messages,
       count(*) - count(value) AS tombstones, coalesce(sum(strlen(value)), 0) AS bytes
FROM topic_messages GROUP BY 1, 2"""

REPEATED_MESSAGES_SQL = f"""
SELECT f.p AS "partition", f.o AS "offset", copies FROM (
  SELECT value, count(*) AS copies, min(struct_pack(p := "partition", o := "offset")) AS f
  FROM topic_messages WHERE value IS NOT NULL AND {_STRIP.format(x='value')} <> ''
  GROUP BY value HAVING count(*) > 1)"""

RAW_FILE_INVENTORY_SQL = f"""
SELECT file_name, min("partition") AS "partition", count(*) AS lines,
       count(CASE WHEN {_STRIP.format(x='line')} = '' THEN 1 END) AS blank_lines,
       NOT ends_with(file_name, '.txt') AS ignored
FROM raw_lines GROUP BY file_name"""

LANDING_CHECK_SQL = """
SELECT "partition", count(DISTINCT file_name) AS files, count(*) AS lines
FROM raw_lines WHERE ends_with(file_name, '.txt') GROUP BY 1"""

PRIMARY_KEY_VIOLATIONS_SQL = f"""
SELECT home, "timestamp", count(*) AS rows FROM (
  SELECT CASE WHEN home <> '' THEN home END AS home, {_ts_sql('"timestamp"')} AS "timestamp" FROM source_rows)
GROUP BY 1, 2 HAVING home IS NULL OR "timestamp" IS NULL OR count(*) > 1"""

_MEASURE_NAMES = MEASURES
CLEAN_SOURCE_ROWS_SQL = (
    "WITH t AS (SELECT line_no, home, "
    + _ts_sql('"timestamp"')
    + ' AS ts, '
    + ", ".join(f"{_num_sql(m)} AS n_{m}" for m in _MEASURE_NAMES)
    + ", "
    + " OR ".join(f"({m} IS NULL OR {m} = '')" for m in _MEASURE_NAMES)
    + " AS missing FROM source_rows)\n"
    + 'SELECT home, ts AS "timestamp", '
    + ", ".join(f"n_{m} AS {m}" for m in _MEASURE_NAMES)
    + " FROM t WHERE home IS NOT NULL AND home <> '' AND ts IS NOT NULL AND NOT missing AND "
    + " AND ".join(f"n_{m} IS NOT NULL" for m in _MEASURE_NAMES)
    + ' QUALIFY row_number() OVER (PARTITION BY home, ts ORDER BY line_no DESC) = 1'
)
