"""Sinks and sources: round trips, ordering, idempotent reloads, merges, publishing and compaction."""

from __future__ import annotations

import glob
import json
import os

import pytest
from conftest import rows
from pyspark.sql import functions as F

from thermolake.operators import cleaning
from thermolake.plans.incremental import IncrementalCleaner
from thermolake.schema import MEASURES
from thermolake.sources import clean_zone, raw_zone, topic, warehouse
from thermolake.sources.files import write_text
from thermolake.sources.partitioned import DayTable, with_day
from thermolake.sources.tables import read_table


def test_clean_csv_round_trip_is_exact_and_sorted(spark, odd, scratch):
    readings = read_table(spark, odd, "sensor_data")
    clean_zone.write_clean_csv(readings, f"{scratch}/clean")
    assert rows(clean_zone.read_clean_csv(spark, f"{scratch}/clean")) == rows(readings)
    lines = []
    for f in sorted(glob.glob(f"{scratch}/clean/part-*")):
        lines += open(f, encoding="utf-8").read().splitlines()
    keys = [(ln.split(",")[0], ln.split(",")[1]) for ln in lines]
    assert keys == sorted(keys) and len(lines) == readings.count()
    assert all(len(ln.split(",")) == 14 for ln in lines)


def test_canonical_lines(spark):
    from decimal import Decimal

    from thermolake.schema import READING_SCHEMA

    import datetime as dt

    vals = [Decimal("21"), Decimal("21.37"), Decimal("1120"), Decimal("10000000"), Decimal("0.0001")] + [Decimal("1.5")] * 7
    df = spark.createDataFrame([("hm-x", dt.datetime(2023, 8, 1, 0, 15), *vals)], READING_SCHEMA)
    line = clean_zone.canonical_lines(df).collect()[0].line
    assert line == "hm-x,2023-08-01 00:15:00,21.0,21.37,1120.0,10000000.0,0.0001," + ",".join(["1.5"] * 7)


def test_load_is_idempotent_and_checked(spark, small, scratch):
    clean = cleaning.clean_raw_lines(read_table(spark, small, "raw_lines"))
    clean_zone.write_clean_csv(clean, f"{scratch}/clean")
    name = "readings_io_test"
    first = rows(warehouse.load_clean_zone(spark, f"{scratch}/clean", f"{scratch}/stage", name, f"{scratch}/wh"))
    second = rows(warehouse.load_clean_zone(spark, f"{scratch}/clean", f"{scratch}/stage2", name, f"{scratch}/wh"))
    assert first == second == rows(clean)
    # a clean zone with a repeated key fails and leaves the table as it was
    clean_zone.write_clean_csv(clean.unionByName(clean.limit(1)), f"{scratch}/bad")
    with pytest.raises(warehouse.KeyViolation):
        warehouse.load_clean_zone(spark, f"{scratch}/bad", f"{scratch}/stage3", name, f"{scratch}/wh")
    assert rows(spark.table(name)) == first


def test_bad_field_fails_the_load(spark, scratch):
    os.makedirs(f"{scratch}/broken", exist_ok=True)
    with open(f"{scratch}/broken/part-00000.csv", "w") as f:
        f.write("hm-a,2023-08-01 00:00:00," + ",".join(["x1"] + ["1.0"] * 11) + "\n")
    with pytest.raises(Exception):
        warehouse.load_clean_zone(spark, f"{scratch}/broken", f"{scratch}/st", "readings_broken", f"{scratch}/wh")


def test_merge_replaces_and_adds_and_is_idempotent(spark, odd):
    table = read_table(spark, odd, "sensor_data")
    batch = cleaning.clean_messages(read_table(spark, odd, "topic_messages"))
    once = warehouse.merge_readings(table, batch)
    twice = warehouse.merge_readings(once, batch)
    assert rows(once) == rows(twice)
    assert once.count() == once.select("home", "timestamp").distinct().count()
    assert rows(once.join(batch.select("home", "timestamp"), ["home", "timestamp"], "left_semi")) == rows(batch)


def test_publish_encodes_every_row(spark, small, scratch):
    src = read_table(spark, small, "source_rows")
    sent = topic.publish(src, f"{scratch}/topic", order="line_no")
    got = spark.read.parquet(f"{scratch}/topic").collect()
    assert sent == len(got) == src.count()
    decoded = sorted(json.dumps(json.loads(r.value), sort_keys=True) for r in got)
    want = sorted(
        json.dumps({k: v for k, v in r.asDict().items() if k != "line_no"}, sort_keys=True) for r in src.collect()
    )
    assert decoded == want
    by_part = {}
    for r in sorted(got, key=lambda r: r.offset):
        by_part.setdefault(r.partition, []).append(r.offset)
    assert all(v == sorted(v) for v in by_part.values())


def test_compaction_keeps_lines_and_order(spark, odd, scratch):
    lines = cleaning.txt_files(read_table(spark, odd, "raw_lines"))
    compacted = raw_zone.compact(lines, f"{scratch}/zone", rows_per_file=500)
    assert compacted.count() == lines.count()
    again = raw_zone.compact(compacted, f"{scratch}/zone2", rows_per_file=500)
    assert rows(again) == rows(compacted)
    as_lines = compacted.withColumnRenamed("line", "value")
    arrival_clean = cleaning.clean_messages(as_lines, arrival=["partition", "arrival"])
    assert rows(arrival_clean) == rows(cleaning.clean_raw_lines(lines))


def test_compaction_deals_long_lines_to_several_tasks(spark, scratch):
    """Made-up lines; one file would hold them all by their number, but not by their size."""
    lines = spark.range(400).selectExpr("0 AS partition", "'a.txt' AS file_name", "int(id) AS line_no", "repeat('x', 1000) AS line")
    compacted = raw_zone.compact(lines, f"{scratch}/zone", bytes_per_file=100_000)
    written = compacted.groupBy(F.input_file_name()).count().collect()
    assert 4 <= len(written) <= 6 and sum(r["count"] for r in written) == 400


def test_text_zone_reader_keeps_lines(spark, scratch):
    os.makedirs(f"{scratch}/raw/partition=3", exist_ok=True)
    with open(f"{scratch}/raw/partition=3/home_readings+3+000000000000+000000000002.txt", "w", newline="") as f:
        f.write('{"a": 1}\r\n\n  \n')
    got = sorted(tuple(r) for r in raw_zone.read_text_zone(spark, f"{scratch}/raw").collect())
    assert got == [
        (3, "home_readings+3+000000000000+000000000002.txt", 1, '{"a": 1}\r'),
        (3, "home_readings+3+000000000000+000000000002.txt", 2, ""),
        (3, "home_readings+3+000000000000+000000000002.txt", 3, "  "),
    ]


def test_incremental_clean_equals_full_clean(spark, odd, scratch):
    lines = read_table(spark, odd, "raw_lines")
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())[::-1]
    cleaner = IncrementalCleaner(scratch)
    for k in (5, 17, len(names)):
        cleaner.run(lines.filter(F.col("file_name").isin(names[:k])))
    assert cleaner.run(lines) == 0
    # a fresh cleaner object over the same state resumes without repeats
    assert IncrementalCleaner(scratch).run(lines) == 0
    assert rows(cleaner.table(spark)) == rows(cleaning.clean_raw_lines(lines))
    assert set(cleaner.table(spark).columns) == {"home", "timestamp", *MEASURES}


def test_canonical_lines_match_shortest_double_text(spark, odd):
    from decimal import Decimal

    def text(v):
        s = repr(float(v))
        if "e" in s:
            s = format(Decimal(s), "f")
            s = s if "." in s else s + ".0"
        return s

    readings = read_table(spark, odd, "sensor_data")
    got = {(r.home, r.timestamp): r.line for r in clean_zone.canonical_lines(readings).collect()}
    complete = [r for r in readings.collect() if all(r[m] is not None for m in MEASURES)]
    assert len(got) == len(complete)
    for r in complete:
        want = ",".join([r.home, r.timestamp.strftime("%Y-%m-%d %H:%M:%S")] + [text(r[m]) for m in MEASURES])
        assert got[(r.home, r.timestamp)] == want


def test_zone_runs_read_only_new_files(spark, odd, scratch):
    lines = read_table(spark, odd, "raw_lines")
    by_file = {}
    for r in lines.collect():
        by_file.setdefault((r.partition, r.file_name), []).append((r.line_no, r.line))
    names = sorted(by_file)
    cleaner = IncrementalCleaner(f"{scratch}/state")
    for part in (names[::3], names[1::3], names[2::3]):
        for p, name in part:
            folder = f"{scratch}/zone/partition={p}"
            os.makedirs(folder, exist_ok=True)
            body = "".join(text + "\n" for _, text in sorted(by_file[(p, name)]))
            with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
                f.write(body)
        cleaner.run_zone(spark, f"{scratch}/zone", f"{scratch}/ckpt")
    cleaner.run_zone(spark, f"{scratch}/zone", f"{scratch}/ckpt")
    assert rows(cleaner.table(spark)) == rows(cleaning.clean_raw_lines(lines))


def test_landing_check_fails_without_finished_lines(spark):
    from thermolake.plans.diagnostics import EmptyRawZone, landing_check

    schema = "partition int, file_name string, line_no int, line string"
    with pytest.raises(EmptyRawZone):
        landing_check(spark.createDataFrame([], schema))
    only_unfinished = spark.createDataFrame([(0, "home_readings+0+000000000000.txt.tmp", 1, "{}")], schema)
    with pytest.raises(EmptyRawZone):
        landing_check(only_unfinished)
    ok = spark.createDataFrame([(0, "a.txt", 1, ""), (0, "a.txt", 2, "x"), (1, "b.txt", 1, "y")], schema)
    assert sorted(tuple(r) for r in landing_check(ok).collect()) == [(0, 1, 2), (1, 1, 1)]


def test_clean_csv_keeps_home_names(spark, scratch):
    homes = [" a", "a", "a ", " ", "a,b", 'a"b', "a\nb", "a\\nb", "a\\", "a\r"]
    measures = [f"cast({i}.5 as decimal(28,15)) {m}" for i, m in enumerate(MEASURES)]
    rows = spark.createDataFrame([(h,) for h in homes], "home string").selectExpr("home", "timestamp_ntz'2024-01-01 00:00:00' timestamp", *measures)
    clean_zone.write_clean_csv(rows, f"{scratch}/clean")
    assert sorted(r.home for r in clean_zone.read_clean_csv(spark, f"{scratch}/clean").collect()) == sorted(homes)


def test_export_files_keep_their_order_and_columns(spark, scratch):
    spark.range(0, 4000).selectExpr("id", "'x' extra").repartitionByRange(4, "id").sortWithinPartitions("id").write.option("header", True).csv(f"{scratch}/export")
    rows = clean_zone.read_csv_export(spark, f"{scratch}/export").orderBy("row_order").collect()
    assert [int(r.id) for r in rows] == list(range(4000))
    topic.publish(clean_zone.read_csv_export(spark, f"{scratch}/export"), f"{scratch}/topic", order="row_order")
    assert set(json.loads(spark.read.parquet(f"{scratch}/topic").first().value)) == {"id", "extra"}


def test_published_export_keeps_every_field_as_it_is(spark, scratch):
    """Made-up export rows with empty, missing and padded fields, quotes, commas and line breaks."""
    fields = [("", "a"), (None, "b"), (" p ", 'q"x'), ("é\nz", "c,d"), ("x\r\ny", "\\"), ("z", ""), ("z", None), ("z", None)]

    def cell(text: str | None) -> str:
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    text = "\n".join(["home,note", *[f"{cell(a)},{cell(b)}" for a, b in fields]]) + "\n"
    write_text(spark, f"{scratch}/export/part-0.csv", text)
    assert topic.publish_export(spark, f"{scratch}/export", f"{scratch}/topic", partitions=2) == len(fields)
    sent = spark.read.parquet(f"{scratch}/topic").orderBy("offset").collect()
    assert [tuple(json.loads(r.value).values()) for r in sent] == fields
    assert {r.key for r in sent} == {None}


def test_merge_by_day_upserts_once_and_survives_a_stop(spark, small, scratch, monkeypatch):
    readings = read_table(spark, small, "sensor_data").limit(200).cache()
    some = readings.orderBy("home", "timestamp").limit(20)
    batch = some.withColumn("air_salon", F.lit(1).cast("decimal(28,15)")).union(some.withColumn("home", F.lit("new"))).cache()
    want = rows(warehouse.merge_readings(readings, batch))
    table = DayTable(f"{scratch}/table")
    table.replace_days(with_day(readings).withColumn("batch", F.lit(0)))
    with monkeypatch.context() as m:
        m.setattr(DayTable, "replace_days", lambda self, rows: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            warehouse.merge_by_day(spark, table, batch, 1, f"{scratch}/stage")
    assert rows(table.read(spark).select(*readings.columns)) == rows(readings)
    for _ in range(2):
        warehouse.merge_by_day(spark, table, batch, 1, f"{scratch}/stage")
        assert rows(table.read(spark).select(*readings.columns)) == want
    with pytest.raises(warehouse.KeyViolation):
        warehouse.merge_by_day(spark, table, batch.union(batch), 2, f"{scratch}/stage")
