"""Physical plan shape: pruned scans, pushed filters, no single-task windows, no row-at-a-time UDFs."""

import pytest

from meterflow.plans import cleaning, series


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf01):
    plan = plan_of(cleaning.clean_measurements(spark, sf01))
    assert "ReadSchema: struct<meter_id:string,ts:timestamp,instant_flow_rate_2:double>" in plan


def test_range_bound_reaches_the_scan(spark, sf01):
    assert "GreaterThanOrEqual(ts," in plan_of(series.range_slice(spark, sf01))


def test_rolling_window_is_partitioned_by_meter_and_block(spark, sf01):
    plan = plan_of(cleaning.clean_measurements(spark, sf01))
    assert "_hblk" in plan and "hashpartitioning(meter_id" in plan


def test_gap_markers_read_the_table_twice_at_most(spark, sf01):
    assert plan_of(series.gap_markers(spark, sf01)).count("Scan parquet") <= 2
    assert plan_of(series.gap_markers(spark, sf01, "all")).count("Scan parquet") <= 2


def test_chart_of_one_meter_filters_at_the_scan(spark, sf01):
    for job in (series.meter_chart, series.gap_markers, series.series_payload, series.lttb_downsample):
        assert "EqualTo(meter_id,FM-000-00000)" in plan_of(job(spark, sf01, meter="FM-000-00000"))


@pytest.mark.parametrize("job", [cleaning.refresh_stats, series.range_slice])
def test_readings_are_not_shuffled_to_meet_their_meters_numbers(spark, sf01, job):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1")
    try:
        lines = plan_of(job(spark, sf01)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    joined = next(k for k in range(len(lines) - 1, -1, -1) if "BroadcastHashJoin" in lines[k])
    assert not any("Exchange hashpartitioning" in line for line in lines[joined:])
