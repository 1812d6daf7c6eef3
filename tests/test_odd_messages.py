"""Message texts, time zones, names and files that are easy to get wrong; all rows are made up for the tests."""

import datetime as dt
import os

from pyspark.sql import functions as F

from meterflow.operators import catalog, summaries

ARRIVAL = dt.datetime(2025, 1, 1, 12)


def envelopes(spark, bodies, start=0):
    rows = [(start + k, 0, ARRIVAL + dt.timedelta(minutes=start + k), body) for k, body in enumerate(bodies)]
    return spark.createDataFrame(rows, "event_seq long, partition_id int, arrival_ts timestamp, body string")


def test_days_are_utc_in_any_session_zone(spark):
    rows = spark.sql("select 'm' meter_id, timestamp_micros(1735772400000000) ts, 1.0D flow_ls_smoothed, false is_outlier")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Rome")
        assert summaries.daily_mean(rows).first().day == dt.date(2025, 1, 1)  # 23:00 UTC
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_search_ignores_case_letter_by_letter(spark):
    meters = spark.createDataFrame([("1", "İSTANBUL", None, True), ("2", "ΟΔΟΣ", None, True)],
                                   "meter_id string, name string, location string, is_active boolean")
    meters = meters.withColumns({c: F.lit(None).cast("double") for c in ("latitude", "longitude")}).withColumns(
        {"created_at": F.current_timestamp(), "eventhub_connection_string": F.lit(""), "eventhub_consumer_group": F.lit("")})
    assert [r.meter_id for r in catalog.meter_catalog(meters, "istanbul").collect()] == ["1"]
    assert [r.meter_id for r in catalog.meter_catalog(meters, "οδοσ").collect()] == ["2"]
