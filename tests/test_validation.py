"""Validation rules: hand-written edge cases and a row-by-row model over the tables."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
import rules_model as model
from pyspark.sql import functions as F

from thermolake.operators.validation import tag_messages, tag_source_rows
from thermolake.schema import MEASURES
from thermolake.sources.tables import read_table

# Made-up readings for the tests.
BASE = {"timestamp": "2023-08-18 00:15:00", "home": "hm-test0001"}
BASE.update({m: "21.5" for m in MEASURES})


def msg(**changes) -> str:
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body)


CASES = [
    ("blank", "  \t\r "),
    ("blank", None),
    ("malformed_json", msg()[:40]),
    ("malformed_json", msg().replace('"', "'")),
    ("malformed_json", "[" + msg() + "]"),
    ("malformed_json", "5"),
    ("malformed_json", "null"),
    ("malformed_json", msg() + " trailing"),
    ("malformed_json", msg() + "]"),
    ("malformed_json", msg() + "}"),
    ("malformed_json", msg() + ", {}"),
    ("malformed_json", '{"a": NaN}'),
    ("missing_key", msg(timestamp=...)),
    ("missing_key", msg(timestamp=None)),
    ("missing_key", msg(timestamp="")),
    ("missing_key", msg(home="")),
    ("bad_key", msg(timestamp="junk")),
    ("bad_key", msg(timestamp="2023-02-30 10:00:00")),
    ("bad_key", msg(timestamp="18/08/2023 00:15")),
    ("bad_key", msg(home=5)),
    ("bad_key", msg(timestamp=20230818)),
    ("missing_measure", msg(air_salon=...)),
    ("missing_measure", msg(air_salon=None)),
    ("missing_measure", msg(air_salon="")),
    ("non_numeric", msg(air_salon=" ")),
    ("non_numeric", msg(air_salon="1,5")),
    ("non_numeric", msg(air_salon="0x1p3")),
    ("non_numeric", msg(air_salon="nan")),
    ("non_numeric", msg(air_salon="inf")),
    ("non_numeric", msg(air_salon="1_000")),
    ("non_numeric", msg(air_salon="1e30")),
    ("non_numeric", msg(air_salon="21.37e13")),
    ("non_numeric", msg(air_salon=True)),
    ("non_numeric", msg(air_salon=[21.37])),
    (None, msg()),
    (None, msg(air_salon="0")),
    (None, msg(air_salon=" 21.5 ")),
    (None, msg(air_salon="1e3")),
    (None, msg(air_salon="+.5")),
    (None, msg(air_salon="5.")),
    (None, msg(air_salon=21.5)),
    (None, msg(timestamp="2023-08-18T00:15:00.000Z")),
    (None, msg(timestamp=" 2023-08-18 00:15:00+02:00 ")),
    (None, msg(extra="ignored", fw="2.3.1")),
]


def test_reasons_follow_rule_order(spark):
    df = spark.createDataFrame([(i, v) for i, (_, v) in enumerate(CASES)], "offset long, value string")
    got = {r.offset: r.reason for r in tag_messages(df).collect()}
    for i, (want, value) in enumerate(CASES):
        assert got[i] == want, (value, got[i])


def test_repeated_name_keeps_last_and_names_are_case_sensitive(spark):
    text = msg()[:-1] + ', "air_salon": "7"}'
    upper = json.dumps({("AIR_SALON" if k == "air_salon" else k): v for k, v in BASE.items()})
    df = spark.createDataFrame([(0, text), (1, upper)], "offset long, value string")
    out = {r.offset: r for r in tag_messages(df).collect()}
    assert out[0].reason is None and out[0].air_salon == Decimal("7")
    assert out[1].reason == "missing_measure"


def test_values_are_exact_decimals(spark):
    cases = {"2.1370e+01": "21.37", "21.370000000000001": "21.370000000000001", "1120": "1120", "-0.0000000000000005": "-0.000000000000001"}
    df = spark.createDataFrame([(i, msg(air_salon=k)) for i, k in enumerate(cases)], "offset long, value string")
    got = {r.offset: r.air_salon for r in tag_messages(df).collect()}
    for i, want in enumerate(cases.values()):
        assert got[i] == Decimal(want)


def test_json_numbers_are_read_from_their_text(spark):
    text = msg()[:-1] + ', "air_salon": 21.370000000000001}'
    df = spark.createDataFrame([(0, text)], "offset long, value string")
    assert tag_messages(df).collect()[0].air_salon == Decimal("21.370000000000001")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_topic_tags_match_model(spark, request, folder):
    path = request.getfixturevalue(folder)
    messages = read_table(spark, path, "topic_messages")
    got = {(r.partition, r.offset): r for r in tag_messages(messages).collect()}
    for r in messages.select("partition", "offset", "value").collect():
        reason, home, ts, values = model.tag(r.value)
        g = got[(r.partition, r.offset)]
        assert g.reason == reason, r.value
        if reason is None:
            assert (g.home, g.ts, [g[m] for m in MEASURES]) == (home, ts, values)


def test_raw_line_tags_match_model(spark, odd):
    lines = read_table(spark, odd, "raw_lines")
    got = {(r.file_name, r.line_no): r.reason for r in tag_messages(lines, value="line").collect()}
    for r in lines.collect():
        assert got[(r.file_name, r.line_no)] == model.tag(r.line)[0]


def test_source_rows_rules(spark):
    # made-up export rows
    good = {"line_no": 1, "timestamp": "2023-08-18 00:15:00", "home": "hm-a"} | {m: " 21.5 " for m in MEASURES}
    rows = [
        good,
        good | {"line_no": 2, "air_salon": "n/a"},
        good | {"line_no": 3, "air_salon": "NaN"},
        good | {"line_no": 4, "air_salon": "21,5"},
        good | {"line_no": 5, "air_salon": "21.5e0"},
        good | {"line_no": 6, "timestamp": "N/A"},
        good | {"line_no": 7, "home": ""},
        good | {"line_no": 8, "air_salon": None},
    ]
    schema = "line_no long, timestamp string, home string, " + ", ".join(f"{m} string" for m in MEASURES)
    df = spark.createDataFrame([tuple(r[c] for c in ["line_no", "timestamp", "home", *MEASURES]) for r in rows], schema)
    got = {r.line_no: r.reason for r in tag_source_rows(df).collect()}
    assert got == {1: None, 2: "non_numeric", 3: "non_numeric", 4: "non_numeric", 5: None, 6: "bad_key",
                   7: "missing_key", 8: "missing_measure"}


def test_no_python_udf_in_plan(spark, small):
    plan = tag_messages(read_table(spark, small, "topic_messages")).filter(F.col("reason").isNull())
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in text and "ArrowEvalPython" not in text and "BatchEvalPython" not in text
    assert text.count("from_json") == 1


def test_tiny_exponents_round_to_zero_at_once(spark):
    from thermolake.functions import sql_text

    row = spark.sql(f"SELECT {sql_text.numeric_text('x', 'decimal(28,15)')} AS y FROM VALUES ('1e-1000000000') t(x)").first()
    assert row.y == 0


def test_bare_numbers_keep_every_digit(spark):
    """Made-up messages with numbers that are not exact as doubles, beside forms that need stripping."""
    written = ["1234567890123.123456789012345e0", "1.5E+3", "-0e5", "1e-400", "12e12", "1e13", "4.9e-16", "5.25", "[1e5]", "true"]
    texts = [json.dumps({"home": "h", "timestamp": " 2024-01-01T00:00:00Z", **{m: " 1 " for m in MEASURES}}) for _ in written]
    texts = [t.replace('"air_salon": " 1 "', f'"air_salon": {w}') for t, w in zip(texts, written)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts + [f"\t{texts[0]}\r"])], "i int, value string")
    for r in tag_messages(df).orderBy("i").collect():
        reason, home, ts, values = model.tag(r.value)
        assert (r.reason, r.home, r.ts) == (reason, home, ts)
        assert reason or [r[m] for m in MEASURES] == values
