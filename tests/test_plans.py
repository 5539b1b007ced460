"""Plan shapes: no Python UDFs, no single-partition window over raw rows, pushdown to the scan."""

from __future__ import annotations

from thermolake import jobs


def physical(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_percent_rank_has_no_single_partition_window_over_rows(spark, small):
    df = jobs.global_percent_rank(spark, small)
    logical = df._jdf.queryExecution().optimizedPlan().toString()
    # the only windows are over per-value counts or bucket totals, all partitioned or bounded
    assert "percent_rank" not in logical


def test_column_pruning_reaches_scan(spark, small):
    text = jobs.monthly_correlation(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<timestamp:timestamp_ntz,humidity_salon:decimal(28,15),air_salon:decimal(28,15)>" in text


def test_filter_pushed_to_scan(spark, small):
    text = jobs.hours_above_threshold(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(temperature_bureau), GreaterThanOrEqual(temperature_bureau" in text


def test_no_python_in_any_report(spark, small):
    for name in ["monthly_summary", "rank_band_contrast", "peak_days", "stage_counts", "cadence_gaps", "co2_episodes"]:
        text = physical(getattr(jobs, name)(spark, small))
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text, name
