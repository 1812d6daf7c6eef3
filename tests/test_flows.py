"""Small cases of the flow analyses, the backfill load and the chart payloads with known answers."""

import datetime as dt

import pytest

from meterflow.operators import  flows, summaries
from meterflow.plans import series

ROME = "Europe/Rome"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(params=["UTC", "America/New_York"])
def session(spark, request):
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_volume_is_divided_at_local_midnight_and_pauses_add_nothing(session):
    rows = [("a", at("2024-01-10T22:00"), 10.0), ("a", at("2024-01-10T23:00"), float("nan")),
            ("a", at("2024-01-11T00:00"), 20.0), ("a", at("2024-01-11T02:00:01"), 5.0), ("b", at("2024-01-11T00:00"), 1.0)]
    out = flows.delivered_volume_daily(session.createDataFrame(rows, "meter_id string, ts timestamp, flow_ls_smoothed double"), ROME)
    assert sorted(map(tuple, out.collect())) == [
        ("a", dt.date(2024, 1, 10), pytest.approx(45.0), 1.0), ("a", dt.date(2024, 1, 11), pytest.approx(63.0), 1.0)]


def test_night_flow_uses_earlier_nights_as_baseline(session):
    nights = [("2024-06-01", 1.0), ("2024-06-02", 3.0), ("2024-06-04", 9.0), ("2024-07-10", 5.0)]
    rows = [("a", at(f"{day}T00:30"), v) for day, v in nights] + [("a", at("2024-06-01T02:00"), 99.0)]
    out = flows.night_flow(session.createDataFrame(rows, "meter_id string, ts timestamp, flow_ls_smoothed double"), ROME)
    assert [(str(r.night), r.night_flow, r.baseline) for r in out.orderBy("night").collect()] == [
        ("2024-06-01", 1.0, None), ("2024-06-02", 3.0, 1.0), ("2024-06-04", 9.0, 2.0), ("2024-07-10", 5.0, None)]


def test_stuck_runs_go_on_over_midnight_but_not_over_another_value(spark):
    values = [("2024-01-01T10:00", 1.0), ("2024-01-01T11:00", 2.0), ("2024-01-01T12:00", 1.0), ("2024-01-01T13:00", None),
              ("2024-01-03T01:00", 1.0), ("2024-01-04T01:00", 1.0), ("2024-01-04T02:00", 7.0), ("2024-01-04T03:00", 1.0)]
    clean = spark.createDataFrame([("a", at(t), v) for t, v in values], "meter_id string, ts timestamp, flow_ls_raw double")
    (run,) = flows.stuck_sensor_runs(clean, 2).select("run_start", "run_end", "n_readings", "flow_ls").collect()
    assert (run.n_readings, run.flow_ls) == (3, 1.0)
    assert (run.run_end - run.run_start) == dt.timedelta(days=2, hours=13)


def test_forecast_learns_only_from_earlier_days(spark):
    def rows(last: float):
        past = [("a", at("2024-01-01T00:00") + dt.timedelta(hours=h), float(h % 24)) for h in range(24 * 7)]
        return past + [("a", at("2024-01-08T05:00"), last), ("few", at("2024-01-08T05:00"), 1.0)]

    kind = "meter_id string, ts timestamp, flow_ls_smoothed double"
    one, two = (flows.flow_forecast(spark.createDataFrame(rows(x), kind)).orderBy("hour_start").collect() for x in (1.0, 1e6))
    assert one == two and [r.forecast for r in one] == [float(h) for h in range(24)] and {r.meter_id for r in one} == {"a"}


def test_payload_of_a_meter_without_curve_has_empty_arrays(spark):
    curve = spark.createDataFrame([("c", 0, 50.0, -60.0)], "meter_id string, seq int, p_exceed double, flow_avg_day double")
    old, new = at("2024-01-01T00:00"), at("2024-01-02T00:00")
    rows = [("h", old, None, 2, 1.0, 2.0, 3, new), ("h", old, None, 1, 0.0, 1.0, 1, new), ("h", old, new, 1, 0.0, 1.0, 0, new),
            ("h", old, None, 9, 0.0, 1.0, 7, old)]
    hist = spark.createDataFrame(rows, "meter_id string, window_start timestamp, window_end timestamp, bin_index int, "
                                       "range_start double, range_end double, count bigint, updated_at timestamp")
    c, h = summaries.chart_payloads(curve, hist).orderBy("meter_id").collect()
    assert (c.exceedance_percent, c.flow_ls_smoothed, c.bin_index, c.percent) == ([50.0], [-60.0], [], [])
    assert (h.exceedance_percent, h.bin_index, h["count"], h.percent) == ([], [1, 1, 2], [0, 1, 3], [0.0, 25.0, 75.0])


def test_chart_needs_a_meter(spark, sf01):
    with pytest.raises(ValueError):
        series.meter_chart(spark, sf01, "")
    assert series.meter_chart(spark, sf01, "no such meter").count() == 0
