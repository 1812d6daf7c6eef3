"""Jobs that store their tables return what the reference SQL states, and checks that need no SQL."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from meterflow.plans import catalog, cleaning, series
from tests.compare import check, duck, frames_equal


@pytest.fixture(scope="module")
def con(sf01):
    return duck(sf01)


def test_drift_lists_exactly_the_rows_that_changed(spark, sf01):
    fresh = cleaning.regenerate_clean(spark, sf01).toPandas().set_index(["meter_id", "ts"])
    table = spark.read.parquet(os.path.join(sf01, "clean_readings.parquet")).toPandas().set_index(["meter_id", "ts"])
    both = table.join(fresh, rsuffix="_new")
    a, b = both["flow_ls_smoothed"].astype(float), both["flow_ls_smoothed_new"].astype(float)
    same = (a.isna() & b.isna()) | ((a - b).abs() <= 1e-9 * pd.concat([a.abs(), b.abs()], axis=1).max(axis=1))
    changed = both[~same | (both["is_outlier"] != both["is_outlier_new"])]
    found = cleaning.clean_drift(spark, sf01).toPandas().set_index(["meter_id", "ts"])
    assert len(found) == len(changed) and set(found.index) == set(changed.index)


def test_payload_arrays_are_the_sampled_points_in_order(spark, sf01):
    points = series.stride_sample(spark, sf01).toPandas().sort_values(["meter_id", "ts"])
    packed = series.series_payload(spark, sf01)
    rows = packed.select("meter_id", "n", F.posexplode(F.arrays_zip("ts", "raw", "smoothed", "outlier")).alias("k", "p"))
    flat = rows.select("meter_id", "n", "k", "p.*").toPandas().sort_values(["meter_id", "k"])
    assert (flat.groupby("meter_id")["k"].count() == flat.groupby("meter_id")["n"].first()).all()
    flat = flat.rename(columns={"raw": "flow_ls_raw", "smoothed": "flow_ls_smoothed", "outlier": "is_outlier"})
    columns = ["meter_id", "ts", "flow_ls_raw", "flow_ls_smoothed", "is_outlier"]
    assert flat["ts"].tolist() == points["ts"].tolist()
    frames_equal(flat[columns], points[columns], ["meter_id", "ts"])


def test_dashboard_joins_the_figures_of_each_meter(spark, sf01, con):
    wanted = f"""
SELECT m.meter_id, m.name, m.is_active, s.total_measurements, s.avg_24h, s.avg_all_time, q.q80, f.status
FROM meters m LEFT JOIN ({cleaning.REFRESH_STATS_SQL}) s USING (meter_id)
LEFT JOIN ({cleaning.FLOW_AT_EXCEEDANCE_SQL}) q USING (meter_id)
LEFT JOIN ({catalog.METER_FRESHNESS_SQL}) f USING (meter_id)"""
    assert check(catalog.meter_dashboard(spark, sf01), con, wanted, ["meter_id"]) > 0
