"""Streams over a message folder: draining, restarts and replays give the batch results."""

from __future__ import annotations

import pytest
from conftest import rows
from pyspark.sql import functions as F

from thermolake import jobs
from thermolake.plans import diagnostics
from thermolake.plans.incremental import IncrementalCleaner
from thermolake.sources import snapshots, topic
from thermolake.sources.files import delete_own, list_dirs
from thermolake.sources.partitioned import DayTable
from thermolake.sources.tables import read_table
from thermolake.streaming import landing
from thermolake.streaming.upsert import TopicCleaner, run_late_alerts, run_outcome_counts


def write_in_parts(messages, folder, parts=3):
    # split the topic into files that arrive one after another, by offset range
    top = messages.agg(F.max("offset")).collect()[0][0] + 1
    step = -(-top // parts)
    for i in range(parts):
        chunk = messages.filter((F.col("offset") >= i * step) & (F.col("offset") < (i + 1) * step))
        chunk.coalesce(1).write.mode("append").parquet(folder)
        yield


@pytest.fixture
def parts(spark, small, scratch):
    """A folder whose tables are folders of part files themselves."""
    for name in ("topic_messages", "landed_files"):
        read_table(spark, small, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_text_landing_reads_a_topic_of_several_files(spark, small, parts):
    readings = rows(jobs.clean_topic_readings(spark, small))
    assert readings and rows(jobs.land_text_zone(spark, parts)) == readings == rows(jobs.stream_clean_upsert(spark, parts))


def test_landing_copies_a_topic_of_several_files(spark, small, parts):
    messages = read_table(spark, small, "topic_messages").select("partition", "offset", "value")
    assert rows(jobs.land_topic_stream(spark, parts)) == rows(messages)


def test_late_alerts_come_from_a_topic_of_several_files(spark, small, parts):
    late = rows(jobs.late_arrivals(spark, small))
    assert late and rows(jobs.stream_late_arrivals(spark, parts)) == late


def test_landing_lag_reads_tables_of_several_files(spark, small, parts):
    assert rows(jobs.stream_landing_lag(spark, parts)) == rows(jobs.stream_landing_lag(spark, small)) != []


def test_landing_resumes_without_loss_or_repeat(spark, small, scratch):
    messages = read_table(spark, small, "topic_messages")
    parts = write_in_parts(messages, f"{scratch}/topic")
    for _ in parts:
        stream = topic.subscribe(spark, f"{scratch}/topic")
        landing.land(stream, f"{scratch}/raw", f"{scratch}/ckpt", records_per_file=100)
    landing.land(topic.subscribe(spark, f"{scratch}/topic"), f"{scratch}/raw", f"{scratch}/ckpt")
    landed = landing.read_landed(spark, f"{scratch}/raw")
    assert rows(landed.select("partition", "offset", "value")) == rows(messages.select("partition", "offset", "value"))


def test_replayed_batch_changes_nothing(spark, small, scratch):
    messages = read_table(spark, small, "topic_messages")
    cleaner = TopicCleaner(f"{scratch}/tables")
    cleaner.process(messages, 0)
    first = rows(cleaner.clean_table(spark))
    cleaner.process(messages, 0)
    cleaner.process(messages.withColumn("offset", F.col("offset") + 10_000), 1)
    assert rows(cleaner.clean_table(spark)) == first


def test_outcome_counts_and_late_alerts(spark, small, scratch):
    messages = read_table(spark, small, "topic_messages")
    for _ in write_in_parts(messages, f"{scratch}/topic"):
        run_outcome_counts(topic.subscribe(spark, f"{scratch}/topic"), f"{scratch}/counts", f"{scratch}/c1")
        run_late_alerts(topic.subscribe(spark, f"{scratch}/topic"), f"{scratch}/late", f"{scratch}/c2")
    counts = {r.outcome: r.rows for r in snapshots.read_latest(spark, f"{scratch}/counts").collect()}
    stages = {r.stage: r.rows for r in diagnostics.stage_counts(messages).collect()}
    assert all(stages[k] == v for k, v in counts.items())
    assert sum(counts.values()) == stages["messages"]
    assert rows(spark.read.parquet(f"{scratch}/late")) == rows(diagnostics.late_arrivals(messages))


def test_a_stop_between_removing_and_replacing_a_day_loses_nothing(spark, small, scratch, monkeypatch):
    lines = spark.read.parquet(f"{small}/raw_lines.parquet").limit(300).cache()
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    whole, stopped = IncrementalCleaner(f"{scratch}/whole"), IncrementalCleaner(f"{scratch}/stopped")
    whole.run(lines)
    stopped.run(lines.filter(F.col("file_name") <= names[len(names) // 2]))

    def stop(self, merged):
        stored = list_dirs(spark, self.path)
        day = next(d for r in merged.select("day").distinct().collect() if (d := f"day={r.day}") in stored)
        delete_own(spark, f"{self.path}/{day}")
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(DayTable, "replace_days", stop)
        with pytest.raises(RuntimeError):
            stopped.run(lines)
    stopped.run(lines)
    assert rows(stopped.table(spark)) == rows(whole.table(spark))
    assert stopped.run(lines) == 0


def test_a_batch_without_valid_messages_changes_nothing(spark, scratch):
    """Made-up messages that no rule lets through."""
    cleaner = TopicCleaner(f"{scratch}/empty", views=["monthly_summary", "hourly_peaks"])
    batch = spark.createDataFrame([(0, 1, "not json"), (0, 2, None)], "partition int, offset bigint, value string")
    cleaner.process(batch, 0)
    cleaner.process(batch, 0)
    assert cleaner.clean_table(spark).count() == 0
