"""One entry point per query: ``job(spark, folder)`` reads the named tables in
``folder`` and returns the result DataFrame.

The functions here only wire tables to the operators and plans; all of the
work is in the DataFrame functions they call.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.operators import cleaning, ranking
from thermolake.plans import approximate, diagnostics, forecast, history, profiles, quality, reconcile, regular, reports
from thermolake.plans.backfill import backfill, screen
from thermolake.plans.report import report_lines as format_report
from thermolake.plans.report import write_report
from thermolake.schema import HOME, MEASURES, OUTCOMES, TS
from thermolake.session import fresh_dir
from thermolake.sources import clean_zone, raw_zone, snapshots, topic, warehouse
from thermolake.sources.partitioned import DayTable, with_day
from thermolake.sources.tables import read_table, stream_table
from thermolake.streaming import lag, landing, text_landing
from thermolake.streaming.upsert import TopicCleaner, run_late_alerts, run_outcome_counts


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_data")


def _topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "topic_messages")


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_lines")


def _source(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_rows")


def office_minus_living_room():
    """Office minus living-room temperature, the ranking key of the band reports."""
    return F.col("temperature_bureau") - F.col("temperature_salon")


def monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly means of living-room and office temperature and humidity, and living-room CO2, all homes pooled."""
    return reports.monthly_summary(_readings(spark, folder))


def monthly_summary_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary for every home."""
    return reports.monthly_summary(_readings(spark, folder), by=[HOME])


def calendar_month_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary per calendar month, keeping years apart."""
    return reports.calendar_month_summary(_readings(spark, folder))


def monthly_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly correlation of living-room CO2 with living-room humidity, all homes pooled."""
    return reports.monthly_correlation(_readings(spark, folder))


def monthly_correlation_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly correlation of living-room CO2 with humidity for every home."""
    return reports.monthly_correlation(_readings(spark, folder), by=[HOME])


def night_insulation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean living-room minus outdoor temperature from 02:00 to 06:59, all homes pooled."""
    return reports.night_insulation(_readings(spark, folder))


def night_insulation_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Night-time living-room minus outdoor temperature per home and month."""
    return reports.night_insulation(_readings(spark, folder), by=[HOME])


def hours_above_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Hours per month with the office at or above 27 C, at four samples per hour."""
    return reports.hours_above_threshold(_readings(spark, folder))


def hours_above_threshold_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Office hours at or above 27 C per home and month."""
    return reports.hours_above_threshold(_readings(spark, folder), by=[HOME])


def rank_band_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Office-minus-living-room humidity in the lowest 20% and top 10% of rows by temperature difference."""
    return reports.rank_band_contrast(_readings(spark, folder))


def rank_band_contrast_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """The band contrast with ranks and bands computed within each home."""
    return reports.rank_band_contrast(_readings(spark, folder), by=[HOME])


def peak_days(spark: SparkSession, folder: str) -> DataFrame:
    """The five days with the highest living-room CO2 peak, with the day's mean living-room temperature."""
    return reports.peak_days(_readings(spark, folder))


def peak_days_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Each home's five days with the highest living-room CO2 peak."""
    return reports.peak_days_by_home(_readings(spark, folder))


def daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per home and day: readings, mean temperature of every spot, and the CO2 peak."""
    return profiles.daily_summary(_readings(spark, folder))


def hour_of_day_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per home and hour of day: mean office-minus-living-room temperature and mean CO2."""
    return profiles.hour_of_day_profile(_readings(spark, folder))


def home_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per home: span covered, readings, and completeness against a 15-minute cadence."""
    return profiles.home_coverage(_readings(spark, folder))


def daily_completeness_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Per home and day: quarter hours covered, completeness and extra samples."""
    return profiles.daily_completeness(_readings(spark, folder))


def latest_reading_per_home(spark: SparkSession, folder: str) -> DataFrame:
    """Each home's most recent reading."""
    return profiles.latest_reading_per_home(_readings(spark, folder))


def top_homes_by_peak(spark: SparkSession, folder: str) -> DataFrame:
    """The ten homes with the highest living-room CO2 reading."""
    return profiles.top_homes_by_peak(_readings(spark, folder))


def monthly_measure_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per home, calendar month and measure: rows, nulls, mean, minimum and maximum."""
    return profiles.monthly_measure_stats(_readings(spark, folder))


def heat_hours_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per home, month and indoor room: hours at or above 27 C."""
    return profiles.heat_hours_by_room(_readings(spark, folder))


def air_humidity_correlation_by_room(spark: SparkSession, folder: str) -> DataFrame:
    """Per home, month and sensor spot: correlation of CO2 with humidity."""
    return profiles.air_humidity_correlation_by_room(_readings(spark, folder))


def measure_correlations(spark: SparkSession, folder: str) -> DataFrame:
    """Per home, the correlation of every pair of the 12 measures."""
    return profiles.measure_correlations(_readings(spark, folder))


def office_drying_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Per home, a least-squares line of humidity difference on temperature difference (office minus living room)."""
    return profiles.office_drying_fit(_readings(spark, folder))


def implausible_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Stored values outside physically plausible ranges, such as sensor error codes."""
    return profiles.implausible_readings(_readings(spark, folder))


def hourly_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per home and clock hour: readings and peak living-room CO2."""
    return profiles.hourly_peaks(_readings(spark, folder))


def regular_readings(spark: SparkSession, folder: str) -> DataFrame:
    """One row per home and quarter hour, with gaps of up to an hour filled."""
    return regular.regular_readings(_readings(spark, folder))


def office_heat_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Office temperature of each home's newest fifth of readings, forecast an hour ahead."""
    return forecast.heat_forecast(_readings(spark, folder))


def cadence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps longer than 15 minutes between consecutive readings of a home."""
    return quality.cadence_gaps(_readings(spark, folder))


def co2_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Each home's stretches of living-room CO2 at or above 1500 ppm."""
    return quality.co2_episodes(_readings(spark, folder))


def stuck_sensor_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of one exact value over at least 24 consecutive readings of a measure."""
    return quality.stuck_sensor_runs(_readings(spark, folder))


def global_percent_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percent rank of every reading by office-minus-living-room temperature over the whole table."""
    return ranking.percent_rank(_readings(spark, folder), office_minus_living_room(), name="pct").select("home", "timestamp", "d", "pct")


def percent_rank_by_home(spark: SparkSession, folder: str) -> DataFrame:
    """Exact percent rank of every reading within its home."""
    return ranking.percent_rank(_readings(spark, folder), office_minus_living_room(), by=[HOME], name="pct").select("home", "timestamp", "d", "pct")


def tag_reject_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Every finished raw line with the first validation rule it fails."""
    return diagnostics.tag_reject_reason(_raw(spark, folder))


def coerce_measures(spark: SparkSession, folder: str) -> DataFrame:
    """The 12 measures of every decodable raw line as exact decimals, null when not a number."""
    return cleaning.coerce_measures(_raw(spark, folder))


def reject_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Raw lines per validation outcome, and the unique readings that remain."""
    return diagnostics.reject_reason_counts(_raw(spark, folder))


def landing_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files and lines per partition of the raw zone; fails when it holds no finished line."""
    return diagnostics.landing_check(_raw(spark, folder))


def raw_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw file with its line counts and whether the cleaner ignores it."""
    return diagnostics.raw_file_inventory(_raw(spark, folder))


def clean_topic_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Unique valid readings of the topic, the last arrival by (partition, offset) winning."""
    return cleaning.clean_messages(_topic(spark, folder))


def reading_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each reading of the topic, with the time it was current."""
    return history.reading_history(_topic(spark, folder))


def salvage_partial_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings of the raw zone, including those in which only some measures are good."""
    return cleaning.salvage_raw_lines(_raw(spark, folder))


def reconcile_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition, messages that landed files miss or repeat, and files that hold too few or too many."""
    return reconcile.reconcile_landing(_topic(spark, folder), read_table(spark, folder, "landed_files"))


def parse_messages(spark: SparkSession, folder: str) -> DataFrame:
    """The known fields of every message that is one strict JSON object, as text."""
    return cleaning.parse_messages(_topic(spark, folder))


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Topic messages per stage: received, each rejection reason, valid and unique."""
    return diagnostics.stage_counts(_topic(spark, folder))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages published more than 15 minutes after the reading they carry."""
    return diagnostics.late_arrivals(_topic(spark, folder))


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Message texts delivered more than once, with their first arrival."""
    return diagnostics.repeated_messages(_topic(spark, folder))


def conflicting_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Readings sent more than once with different values, and the arrival that wins."""
    return diagnostics.conflicting_readings(_topic(spark, folder))


def extra_field_census(spark: SparkSession, folder: str) -> DataFrame:
    """How many decodable messages carry each top-level field name."""
    return diagnostics.extra_field_census(_topic(spark, folder))


def key_body_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable messages whose topic key is missing or differs from the body's home."""
    return diagnostics.key_body_mismatch(_topic(spark, folder))


def partition_load(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: volume, key spread, offset and publish-time range."""
    return diagnostics.partition_load(_topic(spark, folder))


def hourly_message_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, tombstones and bytes per partition and publish hour."""
    return diagnostics.hourly_message_volume(_topic(spark, folder))


def clean_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Unique valid readings of the CSV export, the greatest line number winning."""
    return cleaning.clean_source_rows(_source(spark, folder))


def primary_key_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Export keys that would break the primary key: null parts or repeats."""
    return diagnostics.primary_key_violations(_source(spark, folder))


def _topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The topic table read as a stream from its earliest message."""
    return stream_table(spark, folder, "topic_messages", topic.MESSAGE_SCHEMA)


def _table_name(work: str) -> str:
    return "readings_" + work.rsplit("-", 1)[-1]


def clean_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw zone, overwrite the sorted clean CSV, and return it parsed back."""
    work = fresh_dir(spark, "clean_readings")
    clean_zone.write_clean_csv(cleaning.clean_raw_lines(_raw(spark, folder)), f"{work}/clean")
    return clean_zone.read_clean_csv(spark, f"{work}/clean")


def load_sensor_table(spark: SparkSession, folder: str) -> DataFrame:
    """Clean the raw zone into the clean CSV, then reload the typed table from it."""
    work = fresh_dir(spark, "load_sensor_table")
    clean_zone.write_clean_csv(cleaning.clean_raw_lines(_raw(spark, folder)), f"{work}/clean")
    return warehouse.load_clean_zone(
        spark, f"{work}/clean", f"{work}/staging", _table_name(work), f"{work}/warehouse"
    )


def clean_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the readings table as sorted clean CSV and parse it back with fixed types."""
    work = fresh_dir(spark, "clean_csv_roundtrip")
    clean_zone.write_clean_csv(_readings(spark, folder), f"{work}/clean")
    return clean_zone.read_clean_csv(spark, f"{work}/clean")


def canonical_csv_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One canonical clean-CSV line per complete reading, numbers normalised as 21.0."""
    return clean_zone.canonical_lines(_readings(spark, folder))


def merge_new_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the cleaned topic readings into the readings table, kept by day, replacing only the days they touch.

    The batch is written once, so the key check and the merge read it instead
    of cleaning the topic twice.
    """
    work = fresh_dir(spark, "merge_new_readings")
    table = DayTable(f"{work}/table")
    table.replace_days(with_day(_readings(spark, folder)).withColumn("batch", F.lit(0)))
    cleaning.clean_messages(_topic(spark, folder)).write.parquet(f"{work}/batch")
    warehouse.merge_by_day(spark, table, spark.read.parquet(f"{work}/batch"), 1, f"{work}/stage")
    return table.read(spark).select(HOME, TS, *MEASURES)


def land_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Drain the topic into the raw zone with a checkpointed stream and return the landed rows."""
    work = fresh_dir(spark, "land_topic_stream")
    landing.land(_topic_stream(spark, folder), f"{work}/raw", f"{work}/checkpoint")
    return landing.read_landed(spark, f"{work}/raw")


def land_text_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Land the topic as text files, one message per line, and clean the readings from these files."""
    work = fresh_dir(spark, "land_text_zone")
    text_landing.land_text(_topic_stream(spark, folder), f"{work}/raw", f"{work}/checkpoint")
    return cleaning.clean_raw_lines(text_landing.read_text_landing(spark, f"{work}/raw"))


def stream_landing_lag(spark: SparkSession, folder: str) -> DataFrame:
    """How far landed messages trail published ones at every commit, from streams of both."""
    files = stream_table(spark, folder, "landed_files", lag.FILE_SCHEMA)
    follower = lag.LandingLag(fresh_dir(spark, "stream_landing_lag"))
    follower.run(_topic_stream(spark, folder), files)
    return follower.table(spark)


def backfill_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Fill holes of the readings table from backup loggers, as a new version beside a table of quarantined values."""
    work = fresh_dir(spark, "backfill_readings")
    usable, quarantined = screen(read_table(spark, folder, "logger_readings"))
    quarantined.write.parquet(f"{work}/quarantine")
    snapshots.write_version(backfill(_readings(spark, folder), usable), f"{work}/table", 1)
    return snapshots.read_latest(spark, f"{work}/table")


def compact_raw_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite the finished raw files into few large files per partition."""
    work = fresh_dir(spark, "compact_raw_zone")
    return raw_zone.compact(cleaning.txt_files(_raw(spark, folder)), work)


def _stream_cleaner(spark: SparkSession, folder: str, views: list[str]) -> TopicCleaner:
    work = fresh_dir(spark, "stream_clean")
    cleaner = TopicCleaner(f"{work}/tables", views=views)
    cleaner.run(_topic_stream(spark, folder), f"{work}/checkpoint")
    return cleaner


def stream_clean_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The clean table kept by a checkpointed stream that upserts valid readings by arrival."""
    return _stream_cleaner(spark, folder, []).clean_table(spark)


def stream_monthly_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The per-home monthly summary maintained by the stream, with replaced readings retracted."""
    return _stream_cleaner(spark, folder, ["monthly_summary"]).view(spark, "monthly_summary")


def stream_threshold_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Readings with the office at or above 27 C, flagged by the stream and corrected by key."""
    return _stream_cleaner(spark, folder, ["threshold_alerts"]).view(spark, "threshold_alerts")


def stream_hourly_peaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per home and clock hour: readings and peak living-room CO2, maintained by the stream."""
    return _stream_cleaner(spark, folder, ["hourly_peaks"]).view(spark, "hourly_peaks")


def stream_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running message counts per validation outcome, with every outcome listed."""
    work = fresh_dir(spark, "stream_reject_counts")
    run_outcome_counts(_topic_stream(spark, folder), f"{work}/counts", f"{work}/checkpoint")
    counts = snapshots.read_latest(spark, f"{work}/counts", "outcome string, rows bigint")
    names = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return F.broadcast(names).join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Late messages appended once each to an alert sink by a checkpointed stream."""
    work = fresh_dir(spark, "stream_late_arrivals")
    run_late_alerts(_topic_stream(spark, folder), f"{work}/alerts", f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/alerts")


def report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Format the six reports over the readings table and write them as one text report."""
    work = fresh_dir(spark, "report_lines")
    lines = format_report(_readings(spark, folder))
    write_report(lines, f"{work}/report")
    return lines


def approx_monthly_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentiles of each measure per home and month."""
    return approximate.monthly_quantiles(_readings(spark, folder))


def approx_distinct_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct reading instants per home among valid messages."""
    return approximate.distinct_readings(_topic(spark, folder))


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate publish-lateness quantiles per topic partition."""
    return approximate.lateness_quantiles(_topic(spark, folder))


def approx_heavy_homes(spark: SparkSession, folder: str) -> DataFrame:
    """Keys carrying at least 1% of keyed messages, found with a frequent-items sketch."""
    return approximate.heavy_keys(_topic(spark, folder))


def approx_rank_band_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """The band contrast with approximate percentile cut-offs."""
    return approximate.rank_band_contrast(_readings(spark, folder))


def approx_global_percent_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Percent rank by temperature difference with a bounded rank error."""
    return approximate.global_percent_rank(_readings(spark, folder))

