"""Diagnostics without reference SQL, checked row by row against plain-Python versions."""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict

import pytest
import rules_model as model

from thermolake.operators import cleaning
from thermolake.plans import diagnostics
from thermolake.schema import MEASURES, REASONS
from thermolake.sources.tables import read_table

FIELDS = ["home", "timestamp", *MEASURES]


@pytest.fixture(scope="module")
def messages(spark, odd):
    return read_table(spark, odd, "topic_messages")


@pytest.fixture(scope="module")
def records(messages):
    return [r.asDict() for r in messages.collect()]


def plain(value):
    return json.loads(value.strip(model.WS), object_pairs_hook=dict)


def written(value):
    """The message with its numbers as written."""
    return json.loads(value.strip(model.WS), parse_int=str, parse_float=str)


def test_stage_counts(messages, records):
    tags = [model.tag(r["value"]) for r in records]
    reasons = Counter(t[0] for t in tags)
    unique = {(t[1], t[2]) for t in tags if t[0] is None}
    want = {"messages": len(records), **{r: reasons.get(r, 0) for r in REASONS}, "valid": reasons[None], "unique": len(unique)}
    got = {r.stage: r.rows for r in diagnostics.stage_counts(messages).collect()}
    assert got == want


def test_reject_reason_counts(spark, odd):
    lines = [r for r in read_table(spark, odd, "raw_lines").collect() if r.file_name.endswith(".txt")]
    tags = [model.tag(r.line) for r in lines]
    reasons = Counter(t[0] for t in tags)
    want = {"lines": len(lines), **{r: reasons.get(r, 0) for r in REASONS}, "valid": reasons[None],
            "unique": len({(t[1], t[2]) for t in tags if t[0] is None})}
    got = {r.stage: r.rows for r in diagnostics.reject_reason_counts(read_table(spark, odd, "raw_lines")).collect()}
    assert got == want


def test_coerce_measures(spark, odd):
    lines = read_table(spark, odd, "raw_lines")
    got = {(r.file_name, r.line_no): r for r in cleaning.coerce_measures(lines).collect()}
    expected = 0
    for r in lines.collect():
        if not r.file_name.endswith(".txt") or model.tag(r.line)[0] in ("blank", "malformed_json"):
            continue
        expected += 1
        obj = model.decode(r.line)
        g = got[(r.file_name, r.line_no)]
        for m in MEASURES:
            assert g[m] == model.number(obj.get(m)), (r.line, m)
    assert expected == len(got)


def test_parse_messages(messages, records):
    got = {(r.partition, r.offset): r for r in cleaning.parse_messages(messages).collect()}
    decodable = [r for r in records if model.decode(r["value"]) is not None]
    assert len(got) == len(decodable)
    for r in decodable:
        obj, g = plain(r["value"]), got[(r["partition"], r["offset"])]
        for f in FIELDS:
            want, have = obj.get(f), g[f]
            if want is None:
                assert have is None
            elif isinstance(want, str):
                assert have == want
            elif isinstance(want, (int, float)) and not isinstance(want, bool):
                assert have == written(r["value"])[f]
            else:
                assert json.loads(have) == want


def test_parsed_numbers_keep_their_text(spark):
    """Made-up messages with numbers in unusual forms, beside strings that look like marked numbers."""
    text = r'{"n": [1.50, "a\"2"], "home": "#1", "timestamp": "\\", "air_salon": 42.50, "air_bureau": 1E3, "air_chambre": -0.0, "air_exterieur": "#7"}'
    long = '{"x": "' + "7\\\\n" * 100_000 + '", "y": [' + "1.0, " * 50_000 + '2], "home": 1e-1000000000}'
    rows = spark.createDataFrame([(0, 0, text), (0, 1, long)], "partition int, offset long, value string")
    first, second = cleaning.parse_messages(rows).orderBy("offset").collect()
    assert (first.home, first.timestamp, first.air_salon, first.air_bureau) == ("#1", "\\", "42.50", "1E3")
    assert (first.air_chambre, first.air_exterieur, second.home) == ("-0.0", "#7", "1e-1000000000")


def test_late_arrivals(messages, records):
    want = set()
    for r in records:
        reason, home, ts, _ = model.tag(r["value"])
        if reason in (None, "missing_measure", "non_numeric"):
            late = math.floor((r["published_at"] - ts).total_seconds())
            if late > 900:
                want.add((r["partition"], r["offset"], home, ts, late))
    assert {tuple(x) for x in diagnostics.late_arrivals(messages).collect()} == want


def test_conflicting_readings(messages, records):
    groups = defaultdict(list)
    for r in records:
        reason, home, ts, values = model.tag(r["value"])
        if reason is None:
            groups[(home, ts)].append(((r["partition"], r["offset"]), tuple(values)))
    want = set()
    for (home, ts), items in groups.items():
        if len({v for _, v in items}) > 1:
            winner = max(a for a, _ in items)
            want.add((home, ts, len(items), len({v for _, v in items}), *winner))
    assert {tuple(x) for x in diagnostics.conflicting_readings(messages).collect()} == want


def test_extra_field_census(messages, records):
    counts = Counter()
    for r in records:
        if model.decode(r["value"]) is not None:
            # top-level (name, value) pairs, with repeated names kept
            pairs = json.loads(r["value"].strip(model.WS), object_pairs_hook=lambda p: p)
            counts.update({k for k, _ in pairs})
    got = {r.field: (r.messages, r.expected) for r in diagnostics.extra_field_census(messages).collect()}
    assert got == {k: (v, k in FIELDS) for k, v in counts.items()}


def test_key_body_mismatch(messages, records):
    want = set()
    for r in records:
        if model.decode(r["value"]) is None:
            continue
        home = plain(r["value"]).get("home")
        home = home if isinstance(home, str) else None
        if r["key"] is None or home is None or r["key"] != home:
            want.add((r["partition"], r["offset"], r["key"], home))
    assert {tuple(x) for x in diagnostics.key_body_mismatch(messages).collect()} == want
