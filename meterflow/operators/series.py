"""Chart series for every meter: range slices, stride sampling, gaps, break markers,
LTTB downsampling, average lines and packed payloads."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterflow.functions.times import micros
from meterflow.operators.lookup import lookup
from meterflow.operators.sequence import number_rows, with_neighbours
from meterflow.schemas import RangeSpec, range_spec

LTTB_THRESHOLD = 1250
LTTB_SAMPLES = 1000
MARKER_THRESHOLD = 1250


def _nan_null(c: str):
    return F.when(~F.isnan(c), F.col(c))


def range_slice(clean: DataFrame, key: str = "24h") -> DataFrame:
    """Rows within the range's span before each meter's own last reading (bounds included).

    No row before the span of the meter silent for longest is needed; that time filters the scan.
    """
    spec = range_spec(key)
    cols = ["meter_id", "ts", "flow_ls_raw", F.col("flow_ls_smoothed"), "is_outlier"]
    if spec.span_us is None:
        d = clean
    else:
        last = lookup(clean.groupBy("meter_id").agg(F.max("ts").alias("_last")))
        oldest = last.agg(F.min(micros("_last"))).first()[0]
        recent = clean if oldest is None else clean.where(F.col("ts") >= F.timestamp_micros(F.lit(oldest - spec.span_us)))
        d = (recent.join(last, "meter_id")
                  .where(micros(F.col("ts")) >= micros(F.col("_last")) - F.lit(spec.span_us)))
    return d.select(*cols[:3], _nan_null("flow_ls_smoothed").alias("flow_ls_smoothed"), "is_outlier")


def stride_sample(points: DataFrame, cap: int | None) -> DataFrame:
    """Keep every floor(n / cap)-th row per meter from the first when n > cap (soft cap)."""
    if cap is None:
        return points
    d = number_rows(points, "meter_id", "ts", pos="_spos", total="_sn")
    step = F.when(F.col("_sn") > cap, F.floor(F.col("_sn") / cap)).otherwise(F.lit(1))
    return d.where(F.pmod(F.col("_spos"), step) == 0).drop("_spos", "_sn")


def chart_points(clean: DataFrame, key: str = "24h") -> DataFrame:
    """Range slice then stride sample: the points a chart request receives."""
    return stride_sample(range_slice(clean, key), range_spec(key).cap)


def _series() -> WindowSpec:
    """One meter's chart points in order.

    They are bounded by twice the range's cap, or by one day of throttled readings (17,280), so a
    window over them fits any task.
    """
    return Window.partitionBy("meter_id").orderBy("ts")


def _wide_gap(nxt, gap_us: int):
    """Whether the next point at time ``nxt`` is further away than ``gap_us``; false without one."""
    return F.coalesce(micros(nxt) - micros("ts") > F.lit(gap_us), F.lit(False))


def _gap_rows(points: DataFrame, gap_us: int) -> DataFrame:
    """Gap start, end and hours of the rows whose ``_next`` is further away than ``gap_us``."""
    return points.where(_wide_gap("_next", gap_us)).select(
        "meter_id", F.col("ts").alias("gap_start"), F.col("_next").alias("gap_end"),
        ((micros("_next") - micros("ts")) / F.lit(3.6e9)).alias("gap_hours"))


def gaps(points: DataFrame, gap_us: int) -> DataFrame:
    """Consecutive points (by ts, per meter) further apart than ``gap_us``, in series of any length."""
    return _gap_rows(with_neighbours(points.select("meter_id", "ts"), "meter_id", "ts", prev=None), gap_us)


def gap_ranges(clean: DataFrame, key: str = "24h") -> DataFrame:
    """Gaps between the chart points of each meter."""
    points = chart_points(clean, key).select("meter_id", "ts", F.lead("ts").over(_series()).alias("_next"))
    return _gap_rows(points, range_spec(key).gap_us)


def data_gap_report(clean: DataFrame, threshold_hours: float = 2.0) -> DataFrame:
    """Outages longer than the threshold in every meter's full history."""
    return gaps(clean.select("meter_id", "ts"), int(round(threshold_hours * 3_600_000_000)))


def gap_markers(points: DataFrame, spec: RangeSpec) -> DataFrame:
    """Insert break rows so charts do not draw across gaps; seq numbers output rows per meter.

    Above MARKER_THRESHOLD points every point is kept (NULL values become
    breaks) and each gap adds a break after its first point, timed at the
    midpoint for long ranges and untimed otherwise.  Otherwise NULL values
    are dropped and a midpoint break is added only between two valued points.
    """
    point = F.struct("ts", F.col("flow_ls_smoothed").alias("value"))
    p = points.select("meter_id", "ts", F.col("flow_ls_smoothed").alias("value"), F.lead(point).over(_series()).alias("_next"),
                      (F.count(F.lit(1)).over(Window.partitionBy("meter_id")) > MARKER_THRESHOLD).alias("_long"))
    long_series, value, nxt = F.col("_long"), F.col("value"), F.col("_next")
    brk = _wide_gap(nxt["ts"], spec.gap_us) & (long_series | (value.isNotNull() & nxt["value"].isNotNull()))
    mid = F.timestamp_micros(F.shiftright(micros("ts") + micros(nxt["ts"]), 1))

    def row(ts, value, is_break):
        return F.struct(ts.alias("ts"), value.alias("value"), is_break.alias("is_break"))

    rows = F.array_compact(F.array(
        F.when(long_series | value.isNotNull(), row(F.col("ts"), value, value.isNull())),
        F.when(brk, row(F.when(~long_series | F.lit(spec.long_range), mid), F.lit(None).cast("double"), F.lit(True)))))
    p = p.select("meter_id", "ts", rows.alias("_rows"))
    before = F.coalesce(F.sum(F.size("_rows")).over(_series().rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return (p.select("meter_id", before.alias("_before"), "_rows")
             .select("meter_id", "_before", F.posexplode("_rows").alias("_k", "_row"))
             .select("meter_id", (F.col("_before") + F.col("_k")).cast("int").alias("seq"), "_row.*"))


def lttb_indices(x: np.ndarray, y: np.ndarray, samples: int) -> np.ndarray:
    """Largest-Triangle-Three-Buckets: indices of the kept points (first and last always).

    With n points and k samples, bucket i (0..k-3) covers positions
    [1 + floor(i (n-2)/(k-2)), 1 + floor((i+1)(n-2)/(k-2))).  From each bucket
    the point forming the largest triangle with the previous pick and the
    mean of the next bucket (the last point after the final bucket) is kept;
    ties go to the earliest point.
    """
    n = len(x)
    if samples >= n or samples < 3:
        return np.arange(n)
    k = samples
    edges = [1 + (i * (n - 2)) // (k - 2) for i in range(k - 1)]
    kept = [0]
    a = 0
    for i in range(k - 2):
        lo, hi = edges[i], edges[i + 1]
        if i + 1 < k - 2:
            nlo, nhi = edges[i + 1], edges[i + 2]
            cx, cy = x[nlo:nhi].mean(), y[nlo:nhi].mean()
        else:
            cx, cy = x[n - 1], y[n - 1]
        bx, by = x[lo:hi], y[lo:hi]
        area = np.abs((x[a] - cx) * (by - y[a]) - (x[a] - bx) * (cy - y[a]))
        a = lo + int(np.argmax(area))
        kept.append(a)
    kept.append(n - 1)
    return np.asarray(kept)


LTTB_SCHEMA = T.StructType([T.StructField("meter_id", T.StringType()), T.StructField("ts", T.TimestampType()),
                            T.StructField("value", T.DoubleType())])


def lttb_downsample(points: DataFrame, samples: int = LTTB_SAMPLES, threshold: int = LTTB_THRESHOLD) -> DataFrame:
    """Reduce each meter's (already stride-capped) series to ``samples`` points.

    LTTB is sequential (each pick depends on the previous one), so it runs
    per meter in pandas; the stride sampler bounds a group beforehand.
    """
    p = points.where(F.col("flow_ls_smoothed").isNotNull() & ~F.isnan("flow_ls_smoothed")).select(
        "meter_id", "ts", F.col("flow_ls_smoothed").alias("value"))

    def per_meter(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="stable").reset_index(drop=True)
        if len(pdf) <= threshold:
            return pdf[["meter_id", "ts", "value"]]
        x = pdf["ts"].astype("int64").to_numpy() // 1_000_000  # epoch ms
        idx = lttb_indices(x.astype("float64"), pdf["value"].to_numpy(dtype="float64"), samples)
        return pdf.iloc[idx][["meter_id", "ts", "value"]]

    return p.groupBy("meter_id").applyInPandas(per_meter, LTTB_SCHEMA)


def range_average(points: DataFrame, stats: DataFrame, key: str = "24h") -> DataFrame:
    """Each point with the stored mean that matches the range (NULL where there is none)."""
    col = range_spec(key).average_column
    avg = F.col(col) if col else F.lit(None).cast("double")
    s = stats.select("meter_id", avg.alias("average"))
    return points.join(s, "meter_id", "left").select("meter_id", "ts", "flow_ls_smoothed", "average")


def series_payload(points: DataFrame) -> DataFrame:
    """Each meter's points as aligned arrays ordered by ts (NaN elements as NULL)."""
    row = F.struct("ts", "flow_ls_raw", "flow_ls_smoothed", "is_outlier")
    packed = points.groupBy("meter_id").agg(F.array_sort(F.collect_list(row)).alias("_p"))
    def nn(e):
        return F.when(~F.isnan(e), e)

    return packed.select(
        "meter_id", F.size("_p").cast("int").alias("n"),
        F.transform("_p", lambda r: r["ts"]).alias("ts"),
        F.transform("_p", lambda r: nn(r["flow_ls_raw"])).alias("raw"),
        F.transform("_p", lambda r: nn(r["flow_ls_smoothed"])).alias("smoothed"),
        F.transform("_p", lambda r: r["is_outlier"]).alias("outlier"))


def meter_chart(clean: DataFrame, stats: DataFrame, key: str = "24h") -> DataFrame:
    """Chart points in order with the gaps after them and the stored mean of the range.

    ``clean`` holds the readings of the one meter asked for, ``stats`` its statistics.
    """
    spec = range_spec(key)
    average = F.col(spec.average_column) if spec.average_column else F.lit(None).cast("double")
    points = chart_points(clean, key).withColumns({
        "seq": (F.row_number().over(_series()) - 1).cast("int"),
        "gap_after": _wide_gap(F.lead("ts").over(_series()), spec.gap_us)})
    return points.join(stats.select("meter_id", average.alias("average")), "meter_id", "left").select(
        "seq", "ts", _nan_null("flow_ls_raw").alias("flow_ls_raw"), "flow_ls_smoothed", "is_outlier", "gap_after",
        "average").orderBy("seq")
