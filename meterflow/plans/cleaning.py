"""Jobs over the wide readings and the clean table: filtering, checks and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.operators import cleaning, curves, summaries
from meterflow.operators.pivot import CLEAN_JOB
from meterflow.sources.tables import read_table

CLEAN_COLS = ["meter_id", "ts", "flow_ls_raw", "flow_ls_smoothed", "is_outlier",
              "window_median", "thresholds"]


def _clean(spark: SparkSession, tables_dir: str, cols: list[str] | None = None) -> DataFrame:
    return read_table(spark, tables_dir, "clean_readings", cols)


def clean_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    readings = read_table(spark, tables_dir, "readings", ["meter_id", "ts", "instant_flow_rate_2"])
    return cleaning.clean_measurements(readings)


def regenerate_clean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.regenerate_clean(_clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_raw"]))


def clean_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clean_drift(_clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_raw", "flow_ls_smoothed",
                                                          "is_outlier"]))


def clamp_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.clamp_readings(read_table(spark, tables_dir, "readings"))


def finite_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.finite_values(read_table(spark, tables_dir, "readings"))


def valid_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.valid_readings(_clean(spark, tables_dir))


def spike_free_q80(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide readings -> spike filter -> daily means -> duration curve -> Q80, for every meter."""
    clean = clean_measurements(spark, tables_dir)
    ranked = curves.rank_days(summaries.daily_mean(clean))
    return curves.flow_at_exceedance(ranked, with_days=True)


def daily_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.daily_mean(_clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed"]))


def duration_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.duration_curve(_clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed"]),
                                 read_table(spark, tables_dir, "meters", ["meter_id"]))


def flow_at_exceedance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.flow_at_exceedance(duration_curve(spark, tables_dir))


def curve_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.curve_points(duration_curve(spark, tables_dir))


def curve_floor(spark: SparkSession, tables_dir: str) -> DataFrame:
    return curves.curve_floor(duration_curve(spark, tables_dir))


def registered_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    clean = _clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed", "is_outlier"])
    return clean.join(read_table(spark, tables_dir, "meters", ["meter_id"]), "meter_id", "left_semi")


def refresh_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.meter_stats(_clean(spark, tables_dir, ["meter_id", "ts", "flow_ls_smoothed", "is_outlier"]))


def outlier_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return summaries.outlier_daily(_clean(spark, tables_dir, ["meter_id", "ts", "is_outlier"]))


def cleaning_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the next cleaning run will read per meter, and what its cursor has passed too early."""
    cursors = read_table(spark, tables_dir, "etl_cursors").where(F.col("job_name") == CLEAN_JOB)
    row = cursors.select("last_timestamp_ms", F.unix_micros("updated_at")).first() or (0, None)
    return cleaning.cleaning_backlog(read_table(spark, tables_dir, "readings", ["meter_id", "ts", "created_at"]), *row)


# Reference SQL (DuckDB dialect) over the tables registered as views by name.
# Tests run it next to the Spark jobs above and compare the results.

def _clamped(expr: str) -> str:
    return (f"CASE WHEN isnan({expr}) THEN {expr} WHEN {expr} > 9999999.999 THEN 9999999.999 "
            f"WHEN {expr} < -9999999.999 THEN -9999999.999 ELSE {expr} END")


def _rolling_median_sql(table: str, value: str, half: int = 24, sigma: str = "3.5") -> str:
    full = 2 * half + 1
    return f"""
WITH src AS (SELECT meter_id, ts, {value} AS v FROM {table}),
fin AS (SELECT meter_id, ts, v, row_number() OVER (PARTITION BY meter_id ORDER BY ts) AS rn
        FROM src WHERE isfinite(v)),
win AS (SELECT meter_id, ts, count(*) OVER w AS cnt, median(v) OVER w AS med, mad(v) OVER w AS mad
        FROM fin WINDOW w AS (PARTITION BY meter_id ORDER BY rn
                              ROWS BETWEEN {half} PRECEDING AND {half} FOLLOWING)),
res AS (SELECT s.meter_id, s.ts, CASE WHEN isfinite(s.v) THEN s.v END AS raw,
               CASE WHEN w.cnt = {full} THEN w.med END AS med,
               CASE WHEN w.cnt = {full} THEN {sigma}::DOUBLE * 1.4826::DOUBLE * w.mad END AS thr
        FROM src s LEFT JOIN win w ON s.meter_id = w.meter_id AND s.ts = w.ts),
flg AS (SELECT *, coalesce(abs(raw - med) > thr, false) AS is_outlier FROM res)
SELECT meter_id, ts, {_clamped('raw')} AS flow_ls_raw,
       {_clamped('CASE WHEN is_outlier THEN med ELSE raw END')} AS flow_ls_smoothed,
       is_outlier, {_clamped('med')} AS window_median, {_clamped('thr')} AS thresholds
FROM flg"""


CLEAN_MEASUREMENTS_SQL = _rolling_median_sql("readings", "instant_flow_rate_2")

REGENERATE_CLEAN_SQL = _rolling_median_sql("clean_readings", "flow_ls_raw")

CLAMP_READINGS_SQL = f"""
SELECT reading_id, {_clamped('instant_flow_rate_1')} AS instant_flow_rate_1,
       {_clamped('instant_flow_rate_2')} AS instant_flow_rate_2
FROM readings"""

FINITE_VALUES_SQL = "SELECT reading_id, meter_id, ts, " + ", ".join(
    f"CASE WHEN isfinite({c}) THEN {c} END AS {c}" for c in [
        "instant_flow_rate_1", "instant_flow_rate_2", "fluid_velocity_1", "fluid_velocity_2",
        "instant_heat_flow_rate_1", "instant_heat_flow_rate_2", "return_water_temperature_1",
        "return_water_temperature_2", "supplying_water_temperature_1", "supplying_water_temperature_2"]
) + " FROM readings"

VALID_READINGS_SQL = """
SELECT meter_id, ts, flow_ls_smoothed FROM clean_readings
WHERE isfinite(flow_ls_smoothed) AND NOT coalesce(is_outlier, false)"""

OUTLIER_DAILY_SQL = """
SELECT meter_id, timezone('UTC', ts)::DATE AS day, count(*) AS n_rows,
       count(*) FILTER (WHERE is_outlier) AS n_outliers,
       count(*) FILTER (WHERE is_outlier) / count(*) AS outlier_share
FROM clean_readings GROUP BY ALL"""

DAILY_MEAN_SQL = """
SELECT meter_id, timezone('UTC', ts)::DATE AS day, avg(flow_ls_smoothed) AS flow_avg_day
FROM clean_readings WHERE isfinite(flow_ls_smoothed) GROUP BY ALL"""

DURATION_CURVE_SQL = """
WITH d AS (SELECT meter_id, timezone('UTC', ts)::DATE AS day, avg(flow_ls_smoothed) AS flow_avg_day
           FROM clean_readings
           WHERE isfinite(flow_ls_smoothed) AND meter_id IN (SELECT meter_id FROM meters)
           GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY flow_avg_day DESC, day) AS m,
             count(*) OVER (PARTITION BY meter_id) AS n FROM d)
SELECT meter_id, day, flow_avg_day, m, n, m / (n + 1) * 100 AS p_exceed FROM r"""


def _q80_sql(curve: str) -> str:
    lo = "FILTER (WHERE p_exceed < 80)"
    hi = "FILTER (WHERE p_exceed > 80)"
    return f"""
SELECT meter_id,
  CASE WHEN count(*) FILTER (WHERE p_exceed = 80) > 0 THEN max(flow_avg_day) FILTER (WHERE p_exceed = 80)
       ELSE arg_max(flow_avg_day, p_exceed) {lo}
            + (80 - max(p_exceed) {lo}) / (min(p_exceed) {hi} - max(p_exceed) {lo})
              * (arg_min(flow_avg_day, p_exceed) {hi} - arg_max(flow_avg_day, p_exceed) {lo}) END AS q80
FROM ({curve}) c GROUP BY meter_id"""


FLOW_AT_EXCEEDANCE_SQL = _q80_sql(DURATION_CURVE_SQL)

CURVE_POINTS_SQL = f"""
WITH c AS ({DURATION_CURVE_SQL}),
s AS (SELECT *, CASE WHEN n > 20000 THEN n // 20000 ELSE 1 END AS step FROM c)
SELECT meter_id, ((m - 1) // step)::INT AS seq, p_exceed, flow_avg_day FROM s WHERE (m - 1) % step = 0"""

CURVE_FLOOR_SQL = f"""
SELECT meter_id, day, flow_avg_day, p_exceed FROM ({DURATION_CURVE_SQL}) c
WHERE flow_avg_day IS NOT NULL AND flow_avg_day >= -50"""

REFRESH_STATS_SQL = """
WITH v AS (SELECT meter_id, ts, flow_ls_smoothed AS f FROM clean_readings
           WHERE isfinite(flow_ls_smoothed) AND NOT coalesce(is_outlier, false)),
l AS (SELECT meter_id, max(ts) AS last FROM v GROUP BY meter_id),
a AS (SELECT v.*, epoch_us(l.last) - epoch_us(v.ts) AS age FROM v JOIN l USING (meter_id))
SELECT meter_id, count(*) AS total_measurements, min(ts) AS first_measurement, max(ts) AS last_measurement,
       avg(f) FILTER (WHERE age <= 86400000000) AS avg_24h,
       avg(f) FILTER (WHERE age <= 604800000000) AS avg_7d,
       avg(f) FILTER (WHERE age <= 2592000000000) AS avg_30d,
       avg(f) FILTER (WHERE age <= 31104000000000) AS avg_360d,
       avg(f) AS avg_all_time
FROM a GROUP BY meter_id"""

SPIKE_FREE_Q80_SQL = f"""
WITH c AS ({CLEAN_MEASUREMENTS_SQL}),
d AS (SELECT meter_id, timezone('UTC', ts)::DATE AS day, avg(flow_ls_smoothed) AS flow_avg_day
      FROM c WHERE isfinite(flow_ls_smoothed) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY flow_avg_day DESC, day) AS m,
             count(*) OVER (PARTITION BY meter_id) AS n FROM d),
p AS (SELECT meter_id, day, flow_avg_day, m, n, m / (n + 1) * 100 AS p_exceed FROM r),
q AS ({_q80_sql('SELECT * FROM p')})
SELECT q.meter_id, n.n_days, q.q80 FROM q JOIN (SELECT meter_id, max(n) AS n_days FROM p GROUP BY 1) n
USING (meter_id)"""

REGISTERED_READINGS_SQL = """
SELECT meter_id, ts, flow_ls_smoothed, is_outlier FROM clean_readings
WHERE meter_id IN (SELECT meter_id FROM meters)"""

CLEANING_BACKLOG_SQL = """
WITH k AS (SELECT last_timestamp_ms * 1000 AS c, updated_at AS u FROM etl_cursors WHERE job_name = 'clean_measurements'),
r AS (SELECT meter_id, ts, epoch_us(ts) > c AS pending FROM readings, k WHERE epoch_us(ts) > c OR created_at > u)
SELECT meter_id, count(*) FILTER (WHERE pending) AS n_pending, count(*) FILTER (WHERE NOT pending) AS n_missed,
       min(ts) FILTER (WHERE NOT pending) AS first_missed_ts
FROM r GROUP BY 1"""
