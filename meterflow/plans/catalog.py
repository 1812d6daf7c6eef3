"""Jobs over the meter registry joined with readings and stored histograms."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import catalog
from meterflow.plans.defaults import DEFAULT_AS_OF
from meterflow.sources.tables import read_table


def _meters(spark, tables_dir):
    return read_table(spark, tables_dir, "meters")


def _clean(spark, tables_dir, cols=None):
    return read_table(spark, tables_dir, "clean_readings", cols)


def meter_catalog(spark: SparkSession, tables_dir: str, term: str = "", state: str = "all") -> DataFrame:
    return catalog.meter_catalog(_meters(spark, tables_dir), term, state)


def geolocated_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.geolocated_meters(_meters(spark, tables_dir))


def streamable_meters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.streamable_meters(_meters(spark, tables_dir))


def meter_freshness(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return catalog.meter_freshness(_meters(spark, tables_dir), _clean(spark, tables_dir, ["meter_id", "ts"]), as_of)


def fleet_status_summary(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return catalog.fleet_status_summary(spark, _meters(spark, tables_dir),
                                        _clean(spark, tables_dir, ["meter_id", "ts"]), as_of)


def meter_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.meter_detail(_meters(spark, tables_dir),
                                _clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed", "is_outlier"]))


def meter_dashboard(spark: SparkSession, tables_dir: str, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return catalog.meter_dashboard(_meters(spark, tables_dir),
                                   _clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed", "is_outlier"]),
                                   as_of)


def orphan_histogram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.orphan_histogram_rows(read_table(spark, tables_dir, "flow_histogram"), _meters(spark, tables_dir))


def orphan_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.orphan_readings(_clean(spark, tables_dir, ["meter_id", "ts"]), _meters(spark, tables_dir))


def registered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog.registered_readings(_clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed", "is_outlier"]),
                                       _meters(spark, tables_dir))


# Reference SQL (DuckDB dialect) over the tables registered as views by name.

_AS_OF_SQL = "TIMESTAMPTZ '2025-07-01 00:00:00+00'"

METER_FRESHNESS_SQL = f"""
WITH l AS (SELECT meter_id, max(ts) AS last_ts FROM clean_readings GROUP BY 1),
a AS (SELECT m.meter_id, l.last_ts,
             (epoch_us({_AS_OF_SQL}) - epoch_us(l.last_ts)) / 3600000000.0 AS age_hours
      FROM meters m LEFT JOIN l USING (meter_id))
SELECT meter_id, last_ts, age_hours,
       CASE WHEN age_hours IS NULL THEN 'gray' WHEN age_hours > 6 THEN 'red'
            WHEN age_hours > 2 THEN 'orange' ELSE 'green' END AS status
FROM a"""

FLEET_STATUS_SUMMARY_SQL = f"""
WITH f AS ({METER_FRESHNESS_SQL}),
c AS (SELECT status, is_active, count(*) AS n FROM f JOIN meters USING (meter_id) GROUP BY ALL),
k AS (SELECT s.status, a.is_active FROM (VALUES ('green'), ('orange'), ('red'), ('gray')) s(status),
             (VALUES (true), (false)) a(is_active))
SELECT k.status, k.is_active, coalesce(c.n, 0) AS n_meters
FROM k LEFT JOIN c ON k.status = c.status AND k.is_active = c.is_active"""

GEOLOCATED_METERS_SQL = """
SELECT meter_id, name, latitude, longitude, CASE WHEN is_active THEN 'active' ELSE 'inactive' END AS status
FROM meters
WHERE latitude IS NOT NULL AND NOT isnan(latitude) AND latitude <> 0
  AND longitude IS NOT NULL AND NOT isnan(longitude) AND longitude <> 0"""

STREAMABLE_METERS_SQL = """
SELECT meter_id, name, eventhub_connection_string, eventhub_consumer_group FROM meters
WHERE eventhub_connection_string <> '' AND eventhub_consumer_group <> ''"""

METER_CATALOG_SQL = "SELECT meter_id, name, location, is_active FROM meters"

ORPHAN_HISTOGRAM_ROWS_SQL = """
SELECT meter_id, window_start, window_end, bin_index, updated_at FROM flow_histogram
WHERE meter_id NOT IN (SELECT meter_id FROM meters)"""

ORPHAN_READINGS_SQL = """
SELECT meter_id, count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts FROM clean_readings
WHERE meter_id NOT IN (SELECT meter_id FROM meters) GROUP BY 1"""

METER_DETAIL_SQL = """
WITH ids AS (SELECT meter_id FROM meters UNION SELECT meter_id FROM clean_readings),
v AS (SELECT meter_id, ts, flow_ls_smoothed AS f FROM clean_readings
      WHERE isfinite(flow_ls_smoothed) AND NOT coalesce(is_outlier, false)),
vl AS (SELECT meter_id, max(ts) AS last FROM v GROUP BY 1),
s AS (SELECT meter_id, count(*) AS total_measurements,
             avg(f) FILTER (WHERE epoch_us(last) - epoch_us(ts) <= 86400000000) AS avg_24h,
             avg(f) AS avg_all_time
      FROM v JOIN vl USING (meter_id) GROUP BY 1),
al AS (SELECT meter_id, max(ts) AS latest FROM clean_readings GROUP BY 1),
p AS (SELECT c.meter_id, count(*) AS n FROM clean_readings c JOIN al USING (meter_id)
      WHERE epoch_us(c.ts) >= epoch_us(al.latest) - 86400000000 GROUP BY 1)
SELECT ids.meter_id, coalesce(m.name, 'Unknown Misuratore') AS name,
       'Misuratore ' || coalesce(m.name, 'Unknown Misuratore') AS title, m.location, m.is_active,
       s.total_measurements, s.avg_24h, s.avg_all_time, coalesce(p.n, 0) AS n_points_24h
FROM ids LEFT JOIN meters m USING (meter_id) LEFT JOIN s USING (meter_id) LEFT JOIN p USING (meter_id)"""
