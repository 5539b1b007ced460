"""Text landing, reconciliation, landing lag and reading history against plain versions over made-up messages."""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from conftest import rows
from pyspark.sql import functions as F

from thermolake.operators import cleaning
from thermolake.plans import history, reconcile
from thermolake.plans.diagnostics import EmptyRawZone
from thermolake.schema import MEASURES
from thermolake.sources import topic
from thermolake.streaming import text_landing
from thermolake.streaming.lag import FILE_SCHEMA, LandingLag

START = dt.datetime(2024, 1, 1)


def message(home: str, hour: int, value: int) -> str:
    return json.dumps({"home": home, "timestamp": f"2024-01-01 {hour:02d}:00:00", **{m: value for m in MEASURES}})


def made_up_topic(spark, draw: random.Random, count: int = 400):
    """Messages with gaps in the offsets, repeats, corrections and publish times that don't follow the offsets."""
    sent, offset = [], [0, 0, 0]
    for _ in range(count):
        part = draw.choice([0, 0, 0, 1, 2])
        offset[part] += draw.randint(1, 5)
        text = draw.choice([message(draw.choice("ab"), draw.randrange(4), draw.randrange(3)), "not json", None])
        sent.append((part, offset[part], None, text, START + dt.timedelta(seconds=draw.randrange(0, 7200, 30)), "t"))
    return spark.createDataFrame(sent, topic.MESSAGE_SCHEMA), sent


def made_up_files(draw: random.Random, count: int = 60) -> list[tuple]:
    """Files with ranges that overlap, leave holes, reach beyond the topic or end before they start."""
    out = []
    for i in range(count):
        first = draw.randrange(900)
        committed = None if draw.random() < 0.1 else START + dt.timedelta(seconds=draw.randrange(0, 9000, 45))
        out.append((f"f{i}", draw.choice([0, 0, 1, 3]), first, first + draw.randrange(-2, 30), draw.randrange(12), committed))
    return out


def covers(file: tuple, sent: tuple) -> bool:
    return file[5] is not None and file[1] == sent[0] and file[2] <= sent[1] <= file[3]


def test_reconciliation_counts_every_message_and_file(spark):
    draw = random.Random(1)
    messages, sent = made_up_topic(spark, draw)
    files = made_up_files(draw)
    counted = [f for f in files if f[5] is not None]
    want = []
    for part in {m[0] for m in sent} | {f[1] for f in counted}:
        mine = [m for m in sent if m[0] == part]
        times = [sum(covers(f, m) for f in counted) for m in mine]
        missing = [m[1] for m, n in zip(mine, times) if n == 0]
        wrong = sum(f[4] != sum(covers(f, m) for m in mine) for f in counted if f[1] == part)
        want.append((part, len(mine), len(missing), min(missing, default=None), sum(n > 1 for n in times), wrong, not missing and not wrong))
    landed = spark.createDataFrame(files, FILE_SCHEMA)
    for block in (7, reconcile.BLOCK):
        assert rows(reconcile.reconcile_landing(messages, landed, block)) == sorted(want, key=repr)


def test_lag_is_the_same_in_any_order_of_arrival_and_after_restarts(spark, scratch):
    draw = random.Random(2)
    messages, sent = made_up_topic(spark, draw)
    files = made_up_files(draw)
    want = []
    for part, at in {(f[1], f[5]) for f in files if f[5] is not None}:
        newest = max((m[4] for m in sent if m[0] == part and m[4] <= at), default=None)
        lags = []
        for early in (lambda t: t < at, lambda t: t <= at):
            landed = max((m[4] for m in sent for f in files if covers(f, m) and f[1] == part and early(f[5])), default=None)
            lags.append(None if None in (newest, landed) else (newest - landed) // dt.timedelta(seconds=1))
        want.append((part, at, newest, *lags))
    landed = spark.createDataFrame(files, FILE_SCHEMA)
    lag = LandingLag(f"{scratch}/lag")
    (messages.filter("false")).write.parquet(f"{scratch}/topic")
    (landed.filter("false")).write.parquet(f"{scratch}/files")
    for third in draw.sample(range(3), 3):  # parts of both streams arrive in another order than they were written
        messages.filter(F.col("offset") % 3 == third).write.mode("append").parquet(f"{scratch}/topic")
        landed.filter(F.col("first_offset") % 3 == (third + 1) % 3).write.mode("append").parquet(f"{scratch}/files")
        lag.run(topic.subscribe(spark, f"{scratch}/topic"), spark.readStream.schema(FILE_SCHEMA).parquet(f"{scratch}/files"))
    assert rows(lag.table(spark)) == sorted(want, key=repr)
    assert LandingLag(f"{scratch}/none").table(spark).count() == 0


def test_history_gives_back_the_readings_of_any_time(spark):
    messages, sent = made_up_topic(spark, random.Random(3))
    versions = history.reading_history(messages).cache()
    assert rows(versions.filter("valid_to is null").drop("valid_from", "valid_to")) == rows(cleaning.clean_messages(messages))
    times = sorted({m[4] for m in sent})
    for at in [START - dt.timedelta(1), *times[:: len(times) // 6], times[-1]]:
        published = messages.filter(F.col("published_at") <= F.lit(at.isoformat(" ")).cast("timestamp_ntz"))
        assert rows(history.as_of(versions, at)) == rows(cleaning.clean_messages(published))
    ordered = sorted((tuple(r[:2]), r.valid_from, r.valid_to, tuple(r[4:])) for r in versions.filter("valid_to is not null").collect())
    current = {(tuple(r[:2]), r.valid_from): tuple(r[4:]) for r in versions.collect()}
    assert ordered and all(values != current[key, until] for key, _, until, values in ordered)


def test_history_shuffles_the_topic_once(spark, small):
    plan = history.reading_history(spark.read.parquet(f"{small}/topic_messages.parquet"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1


#: Made-up messages whose line breaks and padding must not change what they are.
AWKWARD = [
    message("line\\nbreak", 1, 1).replace("\\\\n", "\\n"), message("a", 2, 2).replace(", ", ",\r\n "), "\n" + message("b", 3, 3) + "\r",
    message("c", 1, 4).replace('"c"', '"c\nd"'), message("c", 1, 4).replace('"c"', '"c\rd"'), message("c", 1, 4).replace('"c"', '"c\td"'),
    message("é ü", 2, 5), "\n", "", None, "\r\n\r\n", message("e", 1, 1) + "\n" + message("e", 1, 2), message("f", 1, 1), message("f", 1, 2),
]


def test_text_landing_keeps_order_and_meaning_over_restarts(spark, scratch):
    texts = AWKWARD * 9
    sent = [(i % 2, i, None, t, START, "t") for i, t in enumerate(texts)]
    for first in range(0, len(sent), 50):
        spark.createDataFrame(sent[first : first + 50], topic.MESSAGE_SCHEMA).repartition(3).write.mode("append").parquet(f"{scratch}/topic")
        for _ in range(2):
            text_landing.land_text(topic.subscribe(spark, f"{scratch}/topic"), f"{scratch}/zone", f"{scratch}/ckpt", records_per_file=4)
    landed = text_landing.read_text_landing(spark, f"{scratch}/zone")
    for part in (0, 1):
        got = [r.line for r in landed.filter(F.col("partition") == part).orderBy("file_name", "line_no").collect()]
        assert got == [t.replace("\n", "\t").replace("\r", "\t") for p, _, _, t, _, _ in sent if p == part and t is not None]
    assert landed.groupBy("partition", "file_name").count().agg(F.max("count")).first()[0] <= 4
    messages = spark.read.parquet(f"{scratch}/topic")
    assert rows(cleaning.clean_raw_lines(landed)) == rows(cleaning.clean_messages(messages))
    lines = rows(landed.select("partition", "line"))
    text_landing.write_batch(messages.filter("offset < 50"), 0, f"{scratch}/zone", 4)  # the first batch again, as after a stop
    assert rows(text_landing.read_text_landing(spark, f"{scratch}/zone").select("partition", "line")) == lines


def test_compaction_switches_at_once_and_takes_in_later_batches(spark, scratch, monkeypatch):
    zone = f"{scratch}/zone"

    def land(batch: int) -> None:
        sent = [(i % 2, 100 * batch + i, f"line {i} of {batch}") for i in range(30)]
        text_landing.write_batch(spark.createDataFrame(sent, "partition int, offset long, value string"), batch, zone, 7)

    def arrived() -> dict[int, list[str]]:
        lines = text_landing.read_text_landing(spark, zone).orderBy("partition", "file_name", "line_no").collect()
        return {part: [r.line for r in lines if r.partition == part] for part in (0, 1)}

    def expected(batches: int) -> dict[int, list[str]]:
        return {part: [f"line {i} of {b}" for b in range(batches) for i in range(part, 30, 2)] for part in (0, 1)}

    land(0), land(1)
    assert text_landing.compact_text_landing(spark, zone) == 1 and arrived() == expected(2)
    land(2)
    assert arrived() == expected(3)
    with monkeypatch.context() as m:  # a stop before the new version is complete
        m.setattr(text_landing.snapshots, "_versions", lambda spark, root: [1])
        text_landing.compact_text_landing(spark, zone)
        assert arrived() == expected(3)
    assert text_landing.compact_text_landing(spark, zone) in (2, None) and arrived() == expected(3)
    assert text_landing.compact_text_landing(spark, zone) is None


def test_nothing_landed(spark, scratch):
    with pytest.raises(EmptyRawZone):
        text_landing.read_text_landing(spark, f"{scratch}/zone")
