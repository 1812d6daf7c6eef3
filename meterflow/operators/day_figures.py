"""Figures per meter and day that add up to the statistics, histogram and curve tables.

When readings of some days arrive, only those days are counted again.  Trailing means need single
readings as well, but only of the days in which their windows begin.  A day's histogram counts hold
for one range of the meter's flow; if the range grows, all its days are counted again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.times import micros, utc_day
from meterflow.functions.values import is_finite
from meterflow.operators.summaries import STAT_WINDOWS, bin_of

KEY = ["meter_id", "day"]


def day_figures(clean: DataFrame) -> DataFrame:
    """Counts, sums and limits of each meter's valid readings and of all its finite flows, per day."""
    flow = F.when(is_finite("flow_ls_smoothed"), F.col("flow_ls_smoothed"))
    valid = F.when(~F.coalesce("is_outlier", F.lit(False)), flow)
    time = F.when(valid.isNotNull(), F.col("ts"))
    return clean.groupBy("meter_id", utc_day("ts").alias("day")).agg(
        F.count(valid).alias("n_valid"), F.sum(valid).alias("sum_valid"), F.min(time).alias("first_valid"),
        F.max(time).alias("last_valid"), F.count(flow).alias("n_flow"), F.sum(flow).alias("sum_flow"),
        F.min(flow).alias("min_flow"), F.max(flow).alias("max_flow"))


def flow_ranges(days: DataFrame) -> DataFrame:
    """Least and greatest flow of each meter that has any."""
    return days.groupBy("meter_id").agg(F.min("min_flow").alias("lo"), F.max("max_flow").alias("hi")).where("lo is not null")


def day_bins(clean: DataFrame, ranges: DataFrame, bins: int) -> DataFrame:
    """``counts``, the readings of each day per histogram bin between the meter's ``lo`` and ``hi``."""
    found = clean.where(is_finite("flow_ls_smoothed")).join(ranges, "meter_id")
    number = bin_of(F.col("flow_ls_smoothed"), F.col("lo"), F.col("hi"), bins)
    return (found.groupBy("meter_id", utc_day("ts").alias("day"), "lo", "hi", number.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
            .groupBy("meter_id", "day", "lo", "hi").agg(F.map_from_entries(F.collect_list(F.struct("bin", "n"))).alias("counts")))


def window_starts(days: DataFrame) -> DataFrame:
    """(meter_id, day) of the days in which the trailing windows of each meter begin."""
    last = days.groupBy("meter_id").agg(F.max(micros("last_valid")).alias("_last")).where("_last is not null")
    starts = [utc_day(F.timestamp_micros(F.col("_last") - span)) for span in STAT_WINDOWS.values()]
    return last.select("meter_id", F.explode(F.array_distinct(F.array(*starts))).alias("day"))


def meter_stats(days: DataFrame, clean: DataFrame) -> DataFrame:
    """The statistics table from ``days`` and the readings in ``clean`` of the days in ``window_starts``."""
    last = days.groupBy("meter_id").agg(F.max("last_valid").alias("_last"))
    valid = clean.where(is_finite("flow_ls_smoothed") & ~F.coalesce("is_outlier", F.lit(False)))
    single = valid.select("meter_id", utc_day("ts").alias("day"), "ts", F.col("flow_ls_smoothed").alias("flow"))
    whole = days.where("n_valid > 0").select("*", F.lit(None).cast("timestamp").alias("ts"), F.lit(None).cast("double").alias("flow"))
    rows = whole.unionByName(single, allowMissingColumns=True).join(last, "meter_id")

    def mean(span: int) -> Column:
        """A day counts as a whole after the one in which the window begins, else by its readings."""
        start = micros("_last") - span
        first_day = utc_day(F.timestamp_micros(start))
        later = F.col("ts").isNull() & (F.col("day") > first_day)
        inside = F.col("ts").isNotNull() & (F.col("day") == first_day) & (micros("ts") >= start)
        total = F.sum(F.when(later, F.col("sum_valid")).when(inside, F.col("flow")))
        return F.try_divide(total, F.sum(F.when(later, F.col("n_valid")).when(inside, F.lit(1))))

    return rows.groupBy("meter_id").agg(
        F.sum("n_valid").alias("total_measurements"), F.min("first_valid").alias("first_measurement"),
        F.max("last_valid").alias("last_measurement"), *[mean(span).alias(name) for name, span in STAT_WINDOWS.items()],
        (F.sum("sum_valid") / F.sum("n_valid")).alias("avg_all_time"))


def bin_counts(days: DataFrame) -> DataFrame:
    """Readings per meter and histogram bin."""
    return days.select("meter_id", F.explode("counts").alias("bin_index", "n")).groupBy("meter_id", "bin_index").agg(
        F.sum("n").alias("count"))


def daily_means(days: DataFrame) -> DataFrame:
    return days.where("n_flow > 0").select(*KEY, (F.col("sum_flow") / F.col("n_flow")).alias("flow_avg_day"))
