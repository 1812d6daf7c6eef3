"""Jobs on the flow over time: water balances, leak and sensor checks, forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators import flows
from meterflow.plans.defaults import DEFAULT_ZONE
from meterflow.sources.tables import read_table


def _smoothed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "clean_readings", ["meter_id", "ts", "flow_ls_smoothed"])


def delivered_volume_daily(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return flows.delivered_volume_daily(_smoothed(spark, tables_dir), zone)


def night_flow(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    return flows.night_flow(_smoothed(spark, tables_dir), zone)


def stuck_sensor_runs(spark: SparkSession, tables_dir: str, least: int = flows.STUCK_READINGS) -> DataFrame:
    return flows.stuck_sensor_runs(read_table(spark, tables_dir, "clean_readings", ["meter_id", "ts", "flow_ls_raw"]), least)


def flow_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flows.flow_forecast(_smoothed(spark, tables_dir))


# Reference SQL (DuckDB dialect) for the default zone and run length.

NIGHT_FLOW_SQL = f"""
WITH r AS (SELECT meter_id, timezone('{DEFAULT_ZONE}', ts::TIMESTAMPTZ) AS t, flow_ls_smoothed AS v
           FROM clean_readings WHERE isfinite(flow_ls_smoothed)),
n AS (SELECT meter_id, t::DATE AS night, count(*) AS n_readings, avg(v) AS night_flow
      FROM r WHERE hour(t) IN (2, 3) GROUP BY ALL)
SELECT *, median(night_flow) OVER (PARTITION BY meter_id ORDER BY night
          RANGE BETWEEN INTERVAL 28 DAY PRECEDING AND INTERVAL 1 DAY PRECEDING) AS baseline FROM n"""

STUCK_SENSOR_RUNS_SQL = """
WITH r AS (SELECT meter_id, ts, flow_ls_raw AS v, row_number() OVER (PARTITION BY meter_id ORDER BY ts)
                  - row_number() OVER (PARTITION BY meter_id, flow_ls_raw ORDER BY ts) AS run
           FROM clean_readings WHERE isfinite(flow_ls_raw))
SELECT meter_id, min(ts) AS run_start, max(ts) AS run_end, count(*) AS n_readings, v AS flow_ls
FROM r GROUP BY meter_id, v, run HAVING count(*) >= 49"""

DELIVERED_VOLUME_DAILY_SQL = f"""
WITH r AS (SELECT meter_id, ts::TIMESTAMPTZ AS a, flow_ls_smoothed AS va,
                  lead(ts::TIMESTAMPTZ) OVER w AS b, lead(flow_ls_smoothed) OVER w AS vb
           FROM clean_readings WHERE isfinite(flow_ls_smoothed) WINDOW w AS (PARTITION BY meter_id ORDER BY ts)),
s AS (SELECT *, timezone('{DEFAULT_ZONE}', a)::DATE AS da, timezone('{DEFAULT_ZONE}', b)::DATE AS db,
             epoch_us(timezone('{DEFAULT_ZONE}', timezone('{DEFAULT_ZONE}', b)::DATE::TIMESTAMP)) AS m,
             epoch_us(a) AS ua, epoch_us(b) AS ub
      FROM r WHERE epoch_us(b) - epoch_us(a) <= 7200000000),
p AS (SELECT meter_id, da AS day, (least(CASE WHEN da = db THEN ub ELSE m END, ub) - ua) / 1e6 AS s, va AS x,
             CASE WHEN da = db THEN vb ELSE va + (vb - va) * (m - ua) / (ub - ua) END AS y FROM s
      UNION ALL
      SELECT meter_id, db, (ub - m) / 1e6, va + (vb - va) * (m - ua) / (ub - ua), vb FROM s WHERE da <> db AND ub > m)
SELECT meter_id, day, sum(s * (x + y) / 2) / 1000 AS volume_m3, sum(s) / 3600 AS covered_hours
FROM p WHERE s > 0 GROUP BY ALL"""
