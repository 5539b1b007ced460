"""Cleaning: last valid arrival wins, compared with a row-by-row model and checked by its laws."""

from __future__ import annotations

import rules_model as model
from conftest import rows
from pyspark.sql import functions as F

from thermolake.operators import cleaning
from thermolake.schema import MEASURES
from thermolake.sources.tables import read_table


def brute_force_clean(records, arrival):
    kept = {}
    for r in sorted(records, key=arrival):
        reason, home, ts, values = model.tag(r["value"])
        if reason is None:
            kept[(home, ts)] = (home, ts, *values)
    return sorted(kept.values(), key=repr)


def test_topic_clean_matches_model(spark, odd):
    messages = read_table(spark, odd, "topic_messages")
    records = [r.asDict() for r in messages.collect()]
    want = brute_force_clean(records, lambda r: (r["partition"], r["offset"]))
    assert rows(cleaning.clean_messages(messages)) == want


def test_raw_clean_matches_model(spark, odd):
    lines = read_table(spark, odd, "raw_lines")
    records = [r.asDict() | {"value": r["line"]} for r in lines.collect() if r["file_name"].endswith(".txt")]
    want = brute_force_clean(records, lambda r: (r["partition"], r["file_name"], r["line_no"]))
    assert rows(cleaning.clean_raw_lines(lines)) == want


def test_repeats_and_later_invalid_change_nothing(spark, small):
    messages = read_table(spark, small, "topic_messages")
    top = messages.agg(F.max("offset")).collect()[0][0]
    # replay every message later, then add broken copies after that
    replay = messages.withColumn("offset", F.col("offset") + top + 1)
    broken = messages.withColumn("offset", F.col("offset") + 2 * top + 2).withColumn(
        "value", F.concat(F.col("value"), F.lit(" trailing"))
    )
    base = rows(cleaning.clean_messages(messages))
    assert rows(cleaning.clean_messages(messages.unionByName(replay).unionByName(broken))) == base


def test_source_rows_keep_greatest_line(spark, odd):
    src = read_table(spark, odd, "source_rows")
    out = cleaning.clean_source_rows(src)
    assert out.count() == out.select("home", "timestamp").distinct().count()
    assert set(out.columns) == {"home", "timestamp", *MEASURES}


def test_coerce_and_parse_shapes(spark, small):
    lines = read_table(spark, small, "raw_lines")
    coerced = cleaning.coerce_measures(lines)
    assert coerced.columns == ["partition", "file_name", "line_no", *MEASURES]
    parsed = cleaning.parse_messages(read_table(spark, small, "topic_messages"))
    assert parsed.columns[:4] == ["partition", "offset", "home", "timestamp"]
    decodable = [r for r in read_table(spark, small, "topic_messages").collect() if model.decode(r.value) is not None]
    assert parsed.count() == len(decodable)
