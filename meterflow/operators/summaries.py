"""Per-meter summaries of the clean table: statistics, daily means, histograms, extents.

All are plain grouped aggregations (partial aggregation before the shuffle)
plus joins to per-meter aggregates, which are stored first and sent to all
executors if few enough, so that the readings themselves are not shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import micros, utc_day
from meterflow.functions.values import finite_or_null, is_finite
from meterflow.operators.lookup import lookup
from meterflow.schemas import DAY_US, HOUR_US

# Trailing windows of the statistics table: column -> span in microseconds.
STAT_WINDOWS = {
    "avg_24h": 24 * HOUR_US,
    "avg_7d": 7 * DAY_US,
    "avg_30d": 30 * DAY_US,
    "avg_360d": 360 * DAY_US,
}

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _valid(clean: DataFrame) -> DataFrame:
    ok = is_finite("flow_ls_smoothed") & ~F.coalesce(F.col("is_outlier"), F.lit(False))
    return clean.where(ok).select("meter_id", "ts", "flow_ls_smoothed")


def meter_stats(clean: DataFrame) -> DataFrame:
    """Count, first/last valid time and trailing means ending at each meter's last valid reading.

    Means are per row; a window includes its lower bound.  Meters without
    valid rows get no row.
    """
    v = _valid(clean)
    j = v.join(lookup(v.groupBy("meter_id").agg(F.max("ts").alias("_last"))), "meter_id")
    age = micros(F.col("_last")) - micros(F.col("ts"))
    windows = [F.avg(F.when(age <= F.lit(span), F.col("flow_ls_smoothed"))).alias(name)
               for name, span in STAT_WINDOWS.items()]
    return (j.groupBy("meter_id")
             .agg(F.count(F.lit(1)).alias("total_measurements"),
                  F.min("ts").alias("first_measurement"),
                  F.max("ts").alias("last_measurement"),
                  *windows,
                  F.avg("flow_ls_smoothed").alias("avg_all_time")))


def daily_mean(clean: DataFrame) -> DataFrame:
    """Plain mean of finite smoothed flow per meter and UTC day; outliers count at their smoothed value."""
    return (clean.where(is_finite("flow_ls_smoothed"))
                 .groupBy("meter_id", utc_day("ts").alias("day"))
                 .agg(F.avg("flow_ls_smoothed").alias("flow_avg_day")))


def hour_window(hours: int, as_of: dt.datetime | None):
    """(start, end) of the histogram window: all time for hours <= 0, else the
    ``hours`` whole hours before ``as_of`` truncated to the hour."""
    if hours <= 0:
        return EPOCH, None
    if as_of is None:
        raise ValueError("as_of is required for a bounded window")
    end = as_of.astimezone(dt.timezone.utc).replace(minute=0, second=0, microsecond=0)
    return end - dt.timedelta(hours=hours), end


def flow_histogram(clean: DataFrame, bins: int = 100, hours: int = 0,
                   as_of: dt.datetime | None = None, include_max: bool = False) -> DataFrame:
    """Equal-width histogram of finite smoothed flow over each meter's own min..max.

    Bin of v: 1 when max = min; B + 1 when v = max (dropped unless
    ``include_max``, which puts it in bin B); else floor(B (v - min) / (max - min)) + 1.
    Every meter with values gets all B bins, empty ones with count 0.
    """
    start, end = hour_window(hours, as_of)
    vals = clean.where(is_finite("flow_ls_smoothed")).select("meter_id", "ts", F.col("flow_ls_smoothed").alias("v"))
    if end is not None:
        vals = vals.where((F.col("ts") >= F.lit(start)) & (F.col("ts") < F.lit(end)))
    return histogram_table(_binned(vals, ["meter_id"], bins, include_max), start, end)


def histogram_table(binned: DataFrame, start: dt.datetime = EPOCH, end: dt.datetime | None = None) -> DataFrame:
    """``binned`` with the window that it was counted over."""
    return binned.select(
        "meter_id", F.lit(start).cast("timestamp").alias("window_start"), F.lit(end).cast("timestamp").alias("window_end"),
        "bin_index", "range_start", "range_end", "count")


def _binned(vals: DataFrame, key: list[str], bins: int, include_max: bool = False) -> DataFrame:
    """All ``bins`` bins of the values ``v`` of each ``key``, as ``flow_histogram`` defines them."""
    bounds = lookup(vals.groupBy(*key).agg(F.min("v").alias("lo"), F.max("v").alias("hi")))
    counts = (vals.join(bounds, key)
                  .select(*key, bin_of(F.col("v"), F.col("lo"), F.col("hi"), bins, include_max).alias("bin_index"))
                  .groupBy(*key, "bin_index").agg(F.count(F.lit(1)).alias("count")))
    return dense_bins(bounds, counts, key, bins)


def bin_of(v: Column, lo: Column, hi: Column, bins: int, include_max: bool = False) -> Column:
    """The number of the bin that holds ``v``; ``bins + 1`` for the greatest value unless ``include_max``."""
    return (F.when(hi == lo, F.lit(1))
             .when(v == hi, F.lit(bins if include_max else bins + 1))
             .otherwise(F.floor(F.lit(bins) * (v - lo) / (hi - lo)) + 1)).cast("int")


def dense_bins(bounds: DataFrame, counts: DataFrame, key: list[str], bins: int) -> DataFrame:
    """Every bin from 1 to ``bins`` between ``lo`` and ``hi`` of each row in ``bounds``, with its count or 0."""
    lo, hi = F.col("lo"), F.col("hi")
    width = (hi - lo) / F.lit(bins)
    dense = bounds.select(*key, "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin_index"))
    i = F.col("bin_index")
    return (dense.join(counts, [*key, "bin_index"], "left")
                 .select(*key, i.cast("int").alias("bin_index"), (lo + (i - 1) * width).alias("range_start"),
                         (lo + i * width).alias("range_end"), F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))


def window_histograms(clean: DataFrame, stored: DataFrame, as_of: dt.datetime, hours: tuple[int, ...] = (24, 168, 720),
                      bins: int = 100) -> DataFrame:
    """Histograms over the last ``hours`` before ``as_of`` and over every bounded window in ``stored``.

    ``stored_count`` is the count that ``stored`` has for the same meter, window and bin.
    """
    def window(start, end) -> Column:
        return F.struct(F.lit(start).cast("timestamp").alias("window_start"), F.lit(end).cast("timestamp").alias("window_end"))

    bounded = stored.where(F.col("window_end").isNotNull())
    refreshed = lookup(bounded.groupBy("meter_id").agg(
        F.collect_set(F.struct("window_start", "window_end")).alias("_stored")))
    usual = F.array(*[window(*hour_window(h, as_of)) for h in hours])
    windows = F.array_distinct(F.concat(usual, F.coalesce("_stored", F.array())))
    vals = (clean.where(is_finite("flow_ls_smoothed")).join(refreshed, "meter_id", "left")
                 .select("meter_id", F.col("flow_ls_smoothed").alias("v"), F.inline(F.filter(
                     windows, lambda w: (F.col("ts") >= w["window_start"]) & (F.col("ts") < w["window_end"])))))
    key = ["meter_id", "window_start", "window_end"]
    return _binned(vals, key, bins).join(
        bounded.select(*key, "bin_index", F.col("count").alias("stored_count")), [*key, "bin_index"], "left")


def latest_histogram(hist: DataFrame) -> DataFrame:
    """Stored bins whose updated_at is the greatest of their meter."""
    newest = hist.groupBy("meter_id").agg(F.max("updated_at").alias("_newest"))
    return (hist.join(newest, (hist["meter_id"] == newest["meter_id"]) & (hist["updated_at"] == newest["_newest"]),
                      "left_semi"))


def histogram_percent(hist: DataFrame) -> DataFrame:
    """Each latest bin's share of the meter's total (0 when the total is 0) and its midpoint."""
    latest = latest_histogram(hist)
    totals = latest.groupBy("meter_id").agg(F.sum("count").alias("_total"))
    pct = F.when(F.col("_total") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("count") / F.col("_total"))
    return (latest.join(totals, "meter_id")
                  .select("meter_id", "window_start", "bin_index", "count", pct.alias("percent"),
                          ((F.col("range_start") + F.col("range_end")) / 2).alias("midpoint")))


def chart_payloads(curve: DataFrame, hist: DataFrame) -> DataFrame:
    """Each meter's duration curve and latest histogram as aligned arrays; empty where it has none.

    ``curve`` is thinned to chart points, which bounds the arrays.
    """
    points = curve.groupBy("meter_id").agg(F.array_sort(F.collect_list(F.struct("p_exceed", "flow_avg_day"))).alias("_c"))
    row = F.struct("bin_index", "window_start", F.col("window_end").isNull().alias("unbounded"), "window_end",
                   "range_start", "range_end", "count")
    bins = latest_histogram(hist).groupBy("meter_id").agg(
        F.array_sort(F.collect_list(row)).alias("_h"), F.sum("count").alias("_total"))

    def values(rows: str, field: str, name: str, kind: str) -> Column:
        return F.coalesce(F.transform(rows, lambda r: r[field]), F.array()).cast(f"array<{kind}>").alias(name)

    total = F.col("_total")
    share = F.transform("_h", lambda r: F.when(total == 0, 0.0).otherwise(100.0 * r["count"] / total))
    return points.join(bins, "meter_id", "full").select(
        "meter_id", values("_c", "p_exceed", "exceedance_percent", "double"),
        values("_c", "flow_avg_day", "flow_ls_smoothed", "double"), values("_h", "bin_index", "bin_index", "int"),
        values("_h", "range_start", "range_start", "double"), values("_h", "range_end", "range_end", "double"),
        values("_h", "count", "count", "bigint"),
        F.coalesce(share, F.array()).cast("array<double>").alias("percent"))


def last_seen(clean: DataFrame) -> DataFrame:
    """Latest reading time per meter, whatever its flow or flag."""
    return clean.groupBy("meter_id").agg(F.max("ts").alias("last_ts"))


def distinct_meters(clean: DataFrame) -> DataFrame:
    return clean.select("meter_id").distinct()


def series_extent(clean: DataFrame) -> DataFrame:
    """Time span over all rows and range of finite smoothed flow, per meter."""
    f = finite_or_null("flow_ls_smoothed")
    return clean.groupBy("meter_id").agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                                         F.min(f).alias("min_flow"), F.max(f).alias("max_flow"))


def latest_reading(clean: DataFrame) -> DataFrame:
    """The newest row of each meter (max_by keeps this a partial aggregation)."""
    row = F.struct("ts", "flow_ls_raw", "flow_ls_smoothed", "is_outlier")
    return (clean.groupBy("meter_id").agg(F.max_by(row, F.col("ts")).alias("r"))
                 .select("meter_id", "r.ts", "r.flow_ls_raw",
                         F.when(~F.isnan("r.flow_ls_smoothed"), F.col("r.flow_ls_smoothed")).alias("flow_ls_smoothed"),
                         "r.is_outlier"))


def outlier_daily(clean: DataFrame) -> DataFrame:
    """Rows and flagged rows per meter and UTC day."""
    flagged = F.coalesce(F.col("is_outlier"), F.lit(False)).cast("long")
    return (clean.groupBy("meter_id", utc_day("ts").alias("day"))
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.sum(flagged).alias("n_outliers"))
                 .withColumn("outlier_share", F.col("n_outliers") / F.col("n_rows")))


def approx_flow_percentiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """5th, 50th and 95th percentile of valid smoothed flow per meter from a mergeable sketch.

    ``percentile_approx`` keeps a bounded summary per meter and merges it
    across partitions; its rank error is at most n / accuracy.
    """
    v = _valid(clean)
    q = F.percentile_approx("flow_ls_smoothed", [0.05, 0.5, 0.95], accuracy)
    return (v.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_valid"), q.alias("_q"))
             .select("meter_id", "n_valid", F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"),
                     F.col("_q")[2].alias("p95")))


def approx_reporting_meters_daily(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct reporting meters per UTC day."""
    return (clean.groupBy(utc_day("ts").alias("day"))
                 .agg(F.approx_count_distinct("meter_id", rsd).cast("double").alias("approx_meters")))
