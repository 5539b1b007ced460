"""From landed text to unique, complete, numeric readings.

Validation always runs before deduplication, so an invalid later arrival never
displaces a valid earlier one. The key is (home, reading instant): spellings of
one instant (space or ``T``, a ``.000`` fraction, a zone suffix) are one key,
and the home is matched exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.functions import sql_text as sql
from thermolake.functions.messages import quote_numbers, with_body
from thermolake.operators.dedup import keep_last
from thermolake.operators.validation import tag_messages, tag_source_rows
from thermolake.schema import DEC_TEXT, HOME, MEASURES, TS

# Arrival order of each input form.
RAW_ARRIVAL = ["partition", "file_name", "line_no"]
TOPIC_ARRIVAL = ["partition", "offset"]


def txt_files(lines: DataFrame) -> DataFrame:
    """Lines of finished raw files only: names ending in ``.txt`` (case matters)."""
    return lines.filter(F.col("file_name").endswith(".txt"))


def _readings(tagged: DataFrame) -> DataFrame:
    return tagged.select(F.col(HOME), F.col("ts").alias(TS), *MEASURES)


def tag_raw_lines(lines: DataFrame, dtype: str = DEC_TEXT) -> DataFrame:
    """Raw-zone lines with validation outcome and decoded fields."""
    return tag_messages(txt_files(lines), value="line", dtype=dtype)


def clean_raw_lines(lines: DataFrame, dtype: str = DEC_TEXT) -> DataFrame:
    """Unique valid readings of the raw zone; the last arrival of a key wins."""
    valid = tag_raw_lines(lines, dtype).filter(F.col("reason").isNull())
    return _readings(keep_last(valid, [HOME, "ts"], RAW_ARRIVAL))


def salvage_raw_lines(lines: DataFrame, dtype: str = DEC_TEXT) -> DataFrame:
    """Readings of the raw zone, keeping those in which only some measures are bad.

    A key with a valid line gives the reading that ``clean_raw_lines`` gives,
    with ``complete`` true. Any other key gives its last line that names a home
    and time and has a measure left; bad measures are null, and lines are not
    combined.
    """
    some = F.coalesce(*MEASURES).isNotNull()
    partial = F.col("reason").isin("missing_measure", "non_numeric") & some
    usable = tag_raw_lines(lines, dtype).filter(F.col("reason").isNull() | partial).withColumn("complete", F.col("reason").isNull())
    last = keep_last(usable, [HOME, "ts"], ["complete", *RAW_ARRIVAL])
    return last.select(HOME, F.col("ts").alias(TS), *MEASURES, "complete")


def clean_messages(messages: DataFrame, arrival: list[str] | None = None, dtype: str = DEC_TEXT) -> DataFrame:
    """Unique valid readings of topic messages; the last (partition, offset) of a key wins."""
    arrival = arrival or TOPIC_ARRIVAL
    valid = tag_messages(messages, value="value", dtype=dtype).filter(F.col("reason").isNull())
    return _readings(keep_last(valid, [HOME, "ts"], arrival))


def clean_source_rows(rows: DataFrame, dtype: str = DEC_TEXT) -> DataFrame:
    """Unique valid readings of the CSV export; the greatest line number of a key wins."""
    valid = tag_source_rows(rows, dtype).filter(F.col("reason").isNull())
    return _readings(keep_last(valid, [HOME, "ts"], ["line_no"]))


def coerce_measures(lines: DataFrame, dtype: str = DEC_TEXT) -> DataFrame:
    """Measures of every decodable raw line as decimals; null when missing or not a number."""
    tagged = tag_raw_lines(lines, dtype)
    decodable = tagged.filter(~F.col("reason").isin("blank", "malformed_json") | F.col("reason").isNull())
    return decodable.select("partition", "file_name", "line_no", *MEASURES)


def parse_messages(messages: DataFrame) -> DataFrame:
    """Known fields of every message that is one strict JSON object, as text.

    A string gives its content, a number its text as written, and a boolean,
    array or object its JSON text; an absent field or JSON null gives null.
    """
    order = [HOME, TS] + MEASURES
    parsed = with_body(messages.select("partition", "offset", "value")).filter(F.col("__body").isNotNull())
    parsed = with_body(parsed.withColumn("__quoted", quote_numbers(F.col("value"))), "__quoted", "__written")
    kinds = parsed.selectExpr(
        "partition",
        "offset",
        *[f"__body.{sql.name(f)} AS __v_{f}" for f in order],
        *[f"schema_of_variant(__body.{sql.name(f)}) AS __k_{f}" for f in order],
        *[f"__written.{sql.name(f)} AS __w_{f}" for f in order],
    )
    return kinds.selectExpr(
        "partition",
        "offset",
        *[
            f"CASE WHEN __k_{f} = 'VOID' THEN NULL "
            f"WHEN startswith(__k_{f}, 'ARRAY') OR startswith(__k_{f}, 'OBJECT') THEN to_json(__v_{f}) "
            f"WHEN {sql.is_number(f'__k_{f}')} THEN substring(CAST(__w_{f} AS STRING), 2) "
            f"ELSE CAST(__v_{f} AS STRING) END AS {sql.name(f)}"
            for f in order
        ],
    )
