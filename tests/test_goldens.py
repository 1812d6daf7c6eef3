"""Small hand-built inputs with known answers, including odd rows."""

import datetime as dt
import json
import math

import pytest
from pyspark.sql import functions as F

from meterflow.operators import catalog, curves, pivot, series, summaries
from meterflow.schemas import range_spec

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def ts(seconds=0.0, hours=0.0, days=0.0):
    return T0 + dt.timedelta(seconds=seconds, hours=hours, days=days)


def naive(t):
    """Collected timestamps are naive UTC (the session zone)."""
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def series_df(spark, values, meter="m1", step_s=60):
    rows = [(meter, ts(seconds=i * step_s), float(v) if v is not None else None) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, v double")


def clean_df(spark, rows):
    return spark.createDataFrame(rows, "meter_id string, ts timestamp, flow_ls_smoothed double, is_outlier boolean")


def test_stats_windows_end_at_last_valid_reading(spark):
    T = ts(days=500)
    rows = [("m", T - dt.timedelta(days=400), 100.0, False), ("m", T - dt.timedelta(days=360), 50.0, False),
            ("m", T - dt.timedelta(days=30), 40.0, False), ("m", T - dt.timedelta(days=7), 30.0, False),
            ("m", T - dt.timedelta(hours=24), 20.0, False), ("m", T, 10.0, None),
            ("m", T + dt.timedelta(hours=1), 999.0, True), ("m", T + dt.timedelta(hours=2), float("nan"), False)]
    r = summaries.meter_stats(clean_df(spark, rows)).collect()[0]
    assert r.total_measurements == 6 and r.last_measurement == naive(T)
    assert (r.avg_24h, r.avg_7d, r.avg_30d, r.avg_360d) == (15.0, 20.0, 25.0, 30.0)
    assert r.avg_all_time == pytest.approx(41.6666667)


def test_histogram_drops_maximum_unless_asked(spark):
    rows = [("m", ts(seconds=i), float(v), False) for i, v in enumerate([0, 1, 2, 9, 10, 10])]
    h = summaries.flow_histogram(clean_df(spark, rows), bins=5).orderBy("bin_index").collect()
    assert [r["count"] for r in h] == [2, 1, 0, 0, 1]
    hm = summaries.flow_histogram(clean_df(spark, rows), bins=5, include_max=True).orderBy("bin_index").collect()
    assert [r["count"] for r in hm] == [2, 1, 0, 0, 3]
    assert h[0].range_start == 0.0 and h[4].range_end == 10.0
    const = [("c", ts(seconds=i), 7.0, False) for i in range(3)]
    hc = summaries.flow_histogram(clean_df(spark, const), bins=5).orderBy("bin_index").collect()
    assert [r["count"] for r in hc] == [3, 0, 0, 0, 0]
    assert all(r.range_start == 7.0 and r.range_end == 7.0 for r in hc)


def test_histogram_percent(spark):
    rows = [("m", T0, None, 1, 0.0, 2.0, 2, T0), ("m", T0, None, 2, 2.0, 4.0, 1, T0), ("m", T0, None, 3, 4.0, 6.0, 1, T0),
            ("m", T0, None, 1, 0.0, 2.0, 9, T0 - dt.timedelta(days=1)),
            ("z", T0, None, 1, 0.0, 1.0, 0, T0)]
    df = spark.createDataFrame(rows, "meter_id string, window_start timestamp, window_end timestamp, bin_index int, "
                                     "range_start double, range_end double, count long, updated_at timestamp")
    out = {(r.meter_id, r.bin_index): r for r in summaries.histogram_percent(df).collect()}
    assert len(out) == 4
    assert [out[("m", i)].percent for i in (1, 2, 3)] == [50.0, 25.0, 25.0]
    assert out[("z", 1)].percent == 0.0 and out[("m", 2)].midpoint == 3.0


def test_duration_curve_and_q80(spark):
    daily = spark.createDataFrame([("m", dt.date(2024, 1, d), float(v)) for d, v in
                                   zip(range(1, 6), [50, 40, 30, 20, 10])], "meter_id string, day date, flow_avg_day double")
    ranked = curves.rank_days(daily)
    ps = [r.p_exceed for r in ranked.orderBy("m").collect()]
    assert ps == pytest.approx([16.6666667, 33.3333333, 50.0, 66.6666667, 83.3333333])
    assert curves.flow_at_exceedance(ranked).collect()[0].q80 == pytest.approx(12.0)
    four = curves.rank_days(daily.where(F.col("flow_avg_day") >= 20))
    assert curves.flow_at_exceedance(four).collect()[0].q80 == 20.0
    three = curves.rank_days(daily.where(F.col("flow_avg_day") >= 30))
    assert curves.flow_at_exceedance(three).collect()[0].q80 is None


def test_curve_floor_keeps_the_floor(spark):
    c = spark.createDataFrame([("m", dt.date(2024, 1, 1), -50.0, 1.0), ("m", dt.date(2024, 1, 2), -50.01, 2.0),
                               ("m", dt.date(2024, 1, 3), None, 3.0)],
                              "meter_id string, day date, flow_avg_day double, p_exceed double")
    assert [r.flow_avg_day for r in curves.curve_floor(c).collect()] == [-50.0]


@pytest.mark.parametrize("n,kept", [(19_999, 19_999), (20_000, 10_000), (25_001, 12_501)])
def test_stride_sample_soft_cap(spark, n, kept):
    pts = spark.range(n).select(F.lit("m").alias("meter_id"),
                                F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 5).alias("ts"))
    assert series.stride_sample(pts, 10_000).count() == kept


def test_gap_ranges_by_range_key(spark):
    pts = spark.createDataFrame([("m", ts()), ("m", ts(hours=2)), ("m", ts(hours=4, seconds=0.001)),
                                 ("m", ts(hours=100))], "meter_id string, ts timestamp")
    assert series.gaps(pts, range_spec("7d").gap_us).count() == 2
    assert series.gaps(pts, range_spec("1y").gap_us).count() == 1


def test_gaps_cross_day_boundaries(spark):
    pts = spark.createDataFrame([("m", ts(hours=20)), ("m", ts(days=3, hours=1)), ("m", ts(days=3, hours=2))],
                                "meter_id string, ts timestamp")
    g = series.gaps(pts, 2 * 3_600_000_000).collect()
    assert len(g) == 1 and g[0].gap_start == naive(ts(hours=20)) and g[0].gap_end == naive(ts(days=3, hours=1))


def test_gap_markers_short_series(spark):
    rows = [("m", ts(hours=0), 1.0), ("m", ts(hours=1), 2.0), ("m", ts(hours=5), 3.0), ("m", ts(hours=6), None),
            ("m", ts(hours=10), 4.0)]
    pts = spark.createDataFrame(rows, "meter_id string, ts timestamp, flow_ls_smoothed double")
    out = series.gap_markers(pts, range_spec("7d")).orderBy("seq").collect()
    # NULL point dropped; a midpoint break only between two valued points (1h -> 5h), none around the NULL.
    assert [(r.seq, r.value, r.is_break) for r in out] == [(0, 1.0, False), (1, 2.0, False), (2, None, True),
                                                          (3, 3.0, False), (4, 4.0, False)]
    assert out[2].ts == naive(ts(hours=3))


def test_lttb_golden():
    import numpy as np
    x = np.arange(8, dtype=float)
    y = np.array([0, 1, 9, 2, 3, -8, 1, 0], dtype=float)
    assert list(series.lttb_indices(x, y, 4)) == [0, 2, 5, 7]


def test_lttb_downsample_keeps_ends(spark):
    pts = spark.range(3000).select(F.lit("m").alias("meter_id"),
                                   F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id")).alias("ts"),
                                   F.sin(F.col("id") / 10.0).alias("flow_ls_smoothed"))
    out = series.lttb_downsample(pts).orderBy("ts").collect()
    assert len(out) == 1000
    assert out[0].value == 0.0 and out[-1].value == pytest.approx(math.sin(299.9))


def test_freshness_lights(spark):
    as_of = ts(days=10)
    ages = {"a": -1, "b": 2, "c": 2 + 1 / 3600, "d": 6, "e": 6 + 1 / 3600}
    clean = spark.createDataFrame([(m, as_of - dt.timedelta(hours=h)) for m, h in ages.items()],
                                  "meter_id string, ts timestamp")
    meters = spark.createDataFrame([(m,) for m in "abcdef"], "meter_id string")
    out = {r.meter_id: r.status for r in catalog.meter_freshness(meters, clean, as_of).collect()}
    assert out == {"a": "green", "b": "green", "c": "orange", "d": "orange", "e": "red", "f": "gray"}


def test_geolocated(spark):
    m = spark.createDataFrame([("a", "A", 39.0, 16.0, True), ("b", "B", 0.0, 16.0, True), ("c", "C", None, 16.0, False)],
                              "meter_id string, name string, latitude double, longitude double, is_active boolean")
    assert [r.meter_id for r in catalog.geolocated_meters(m).collect()] == ["a"]


def test_insert_if_absent_and_upsert_semantics(spark):
    stored = spark.createDataFrame([("k", 1)], "key string, v int")
    new = spark.createDataFrame([("k", 2), ("n", 3)], "key string, v int")
    out = {r.key: (r.v, r.is_new) for r in pivot.insert_if_absent(new, stored, ["key"]).collect()}
    assert out == {"k": (1, False), "n": (3, True)}


def test_cursor_never_moves_back(spark):
    cursors = spark.createDataFrame([("transform_raw_to_measurements", 100), ("clean_measurements", 5_000_000_000_000)],
                                    "job_name string, last_timestamp_ms long")
    raw = spark.createDataFrame([(50,), (None,)], "parent_timestamp_ms long")
    readings = spark.createDataFrame([(T0,)], "ts timestamp")
    out = {r.job_name: r.last_timestamp_ms for r in pivot.advance_cursors(cursors, raw, readings).collect()}
    assert out == {"transform_raw_to_measurements": 100, "clean_measurements": 5_000_000_000_000}


def test_pivot_goldens(spark):
    raw = spark.createDataFrame([
        ("m", 1000, "Instant flow rate 2", 3.0), ("m", 1000, "Instant flow rate 2", 7.0),
        ("m", 1000, "Instant heat flow rate 1", 9.0), ("m", 1000, "instant flow rate 2", 99.0),
        ("m", 2000, "Unknown", 1.0), ("m", None, "Instant flow rate 2", 1.0)],
        "meter_id string, parent_timestamp_ms long, measure_name string, raw_data double")
    out = {r.ts: r for r in pivot.pivot_measures(raw).collect()}
    assert len(out) == 2
    a = out[dt.datetime(1970, 1, 1, 0, 0, 1)]
    assert a.instant_flow_rate_2 == 7.0 and a.instant_heat_flow_rate_2 == 9.0 and a.instant_flow_rate_1 is None
    b = out[dt.datetime(1970, 1, 1, 0, 0, 2)]
    assert all(b[c] is None for c in b.asDict() if c not in ("meter_id", "ts"))


def envelopes(spark, bodies, gap_s=10):
    rows = [(i, T0 + dt.timedelta(seconds=i * gap_s), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "event_seq long, arrival_ts timestamp, body string")


SAMPLE = {"timestamp": 1704067200, "timestampMsec": 1704067200250, "group_name": "north",
          "values": {"m1": {"Instant flow rate 2": {"raw_data": 12.5, "status": 1, "timestamp": 1704067199,
                                                    "timestampMsec": 1704067199900},
                            "Fluid velocity 2": {"raw_data": 0.8}}}}


def with_(**changes):
    body = json.loads(json.dumps(SAMPLE))
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return body
