"""Chart-series jobs over the clean table for one range key at a time.

Each serves the whole fleet, or one meter if ``meter`` names it; the filter reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import series, summaries
from meterflow.plans.defaults import DEFAULT_METER, DEFAULT_RANGE
from meterflow.schemas import range_spec
from meterflow.sources.tables import read_table

SERIES_COLS = ["meter_id", "ts", "flow_ls_raw", "flow_ls_smoothed", "is_outlier"]


def _clean(spark, tables_dir, meter=None, cols=SERIES_COLS):
    clean = read_table(spark, tables_dir, "clean_readings", cols)
    return clean if meter is None else clean.where(F.col("meter_id") == meter)


def range_slice(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
                meter: str | None = None) -> DataFrame:
    return series.range_slice(_clean(spark, tables_dir, meter), key)


def stride_sample(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
                  meter: str | None = None) -> DataFrame:
    return series.chart_points(_clean(spark, tables_dir, meter), key)


def gap_ranges(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
               meter: str | None = None) -> DataFrame:
    return series.gap_ranges(_clean(spark, tables_dir, meter), key)


def gap_markers(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
                meter: str | None = None) -> DataFrame:
    return series.gap_markers(series.chart_points(_clean(spark, tables_dir, meter), key), range_spec(key))


def lttb_downsample(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
                    meter: str | None = None) -> DataFrame:
    return series.lttb_downsample(series.chart_points(_clean(spark, tables_dir, meter), key))


def range_average(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
                  meter: str | None = None) -> DataFrame:
    clean = _clean(spark, tables_dir, meter)
    return series.range_average(series.chart_points(clean, key), summaries.meter_stats(clean), key)


def series_payload(spark: SparkSession, tables_dir: str, key: str = DEFAULT_RANGE,
                   meter: str | None = None) -> DataFrame:
    return series.series_payload(series.chart_points(_clean(spark, tables_dir, meter), key))


def data_gap_report(spark: SparkSession, tables_dir: str, threshold_hours: float = 2.0,
                    meter: str | None = None) -> DataFrame:
    return series.data_gap_report(_clean(spark, tables_dir, meter, ["meter_id", "ts"]), threshold_hours)


def meter_chart(spark: SparkSession, tables_dir: str, meter: str = DEFAULT_METER, key: str = DEFAULT_RANGE) -> DataFrame:
    """The flow chart of one meter, read without touching the rest of the fleet."""
    if not meter:
        raise ValueError("a chart needs a meter id")
    clean = _clean(spark, tables_dir, meter)
    return series.meter_chart(clean, summaries.meter_stats(clean), key)


# Reference SQL (DuckDB dialect) for the default '24h' range (24 h span, no cap, 2 h gaps).

RANGE_SLICE_SQL = """
WITH l AS (SELECT meter_id, max(ts) AS last FROM clean_readings GROUP BY 1)
SELECT c.meter_id, c.ts, c.flow_ls_raw,
       CASE WHEN isnan(c.flow_ls_smoothed) THEN NULL ELSE c.flow_ls_smoothed END AS flow_ls_smoothed,
       c.is_outlier
FROM clean_readings c JOIN l USING (meter_id)
WHERE epoch_us(c.ts) >= epoch_us(l.last) - 86400000000"""

STRIDE_SAMPLE_SQL = RANGE_SLICE_SQL

GAP_RANGES_SQL = f"""
WITH p AS ({RANGE_SLICE_SQL}),
n AS (SELECT meter_id, ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS nxt FROM p)
SELECT meter_id, ts AS gap_start, nxt AS gap_end, (epoch_us(nxt) - epoch_us(ts)) / 3600000000.0 AS gap_hours
FROM n WHERE epoch_us(nxt) - epoch_us(ts) > 7200000000"""

DATA_GAP_REPORT_SQL = """
WITH n AS (SELECT meter_id, ts, lead(ts) OVER (PARTITION BY meter_id ORDER BY ts) AS nxt FROM clean_readings)
SELECT meter_id, ts AS gap_start, nxt AS gap_end, (epoch_us(nxt) - epoch_us(ts)) / 3600000000.0 AS gap_hours
FROM n WHERE epoch_us(nxt) - epoch_us(ts) > 7200000000"""

RANGE_AVERAGE_SQL = f"""
WITH p AS ({RANGE_SLICE_SQL}),
v AS (SELECT meter_id, ts, flow_ls_smoothed AS f FROM clean_readings
      WHERE isfinite(flow_ls_smoothed) AND NOT coalesce(is_outlier, false)),
l AS (SELECT meter_id, max(ts) AS last FROM v GROUP BY 1),
s AS (SELECT meter_id, avg(f) FILTER (WHERE epoch_us(last) - epoch_us(ts) <= 86400000000) AS average
      FROM v JOIN l USING (meter_id) GROUP BY 1)
SELECT p.meter_id, p.ts, p.flow_ls_smoothed, s.average FROM p LEFT JOIN s USING (meter_id)"""


METER_CHART_SQL = f"""
WITH p AS (SELECT r.*, a.average FROM ({RANGE_SLICE_SQL}) r
           JOIN ({RANGE_AVERAGE_SQL}) a USING (meter_id, ts) WHERE r.meter_id = '{DEFAULT_METER}')
SELECT row_number() OVER (ORDER BY ts) - 1 AS seq, ts,
       CASE WHEN isnan(flow_ls_raw) THEN NULL ELSE flow_ls_raw END AS flow_ls_raw, flow_ls_smoothed, is_outlier,
       coalesce(epoch_us(lead(ts) OVER (ORDER BY ts)) - epoch_us(ts) > 7200000000, false) AS gap_after, average
FROM p"""
