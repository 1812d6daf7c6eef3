"""Analyses of the flow over time: delivered volume, night flow, stuck sensors and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.times import MICROS_PER_HOUR, micros, utc_day
from meterflow.functions.values import is_finite
from meterflow.operators.sequence import with_neighbours

DAY_US = 24 * MICROS_PER_HOUR
LONGEST_INTERVAL_US = 2 * MICROS_PER_HOUR
STUCK_READINGS = 49
BASELINE_NIGHTS = 28
FORECAST_DAYS = 28
LEAST_DAYS = 7


def _finite(clean: DataFrame, value: str = "flow_ls_smoothed") -> DataFrame:
    return clean.where(is_finite(value)).select("meter_id", "ts", F.col(value).alias("v"))


def _wall(ts: str | Column, zone: str) -> Column:
    """The wall clock of ``zone``, as the timestamp with that UTC time; free of the session's zone."""
    return F.from_utc_timestamp(ts, zone)


def delivered_volume_daily(clean: DataFrame, zone: str) -> DataFrame:
    """Cubic metres and covered hours per meter and calendar day of ``zone``.

    The flow changes linearly between readings up to 2 h apart; longer pauses add nothing.  An
    interval across midnight is divided there.
    """
    d = _finite(clean).withColumn("_row", F.struct("ts", "v"))
    d = with_neighbours(d, "meter_id", "ts", value="_row", prev=None, nxt="_to")
    start, end, v, to = micros("ts"), micros("_to.ts"), F.col("v"), F.col("_to.v")
    d = d.where(end - start <= LONGEST_INTERVAL_US).select(
        "meter_id", start.alias("a"), end.alias("b"), v.alias("va"), to.alias("vb"),
        utc_day(_wall("ts", zone)).alias("day_a"), utc_day(_wall("_to.ts", zone)).alias("day_b"))
    midnight = micros(F.to_utc_timestamp(F.timestamp_micros(F.unix_date("day_b").cast("long") * DAY_US), zone))
    d = d.withColumn("m", F.when(F.col("day_a") == F.col("day_b"), F.col("b")).otherwise(midnight))
    d = d.withColumn("vm", F.when(F.col("m") == F.col("b"), F.col("vb")).otherwise(
        F.col("va") + (F.col("vb") - F.col("va")) * (F.col("m") - F.col("a")) / (F.col("b") - F.col("a"))))

    def part(day: str, a: str, b: str, va: str, vb: str) -> Column:
        seconds = (F.col(b) - F.col(a)) / F.lit(1e6)
        return F.struct(F.col(day).alias("day"), seconds.alias("s"), (seconds * (F.col(va) + F.col(vb)) / 2).alias("litres"))

    parts = F.array(part("day_a", "a", "m", "va", "vm"), part("day_b", "m", "b", "vm", "vb"))
    return (d.select("meter_id", F.inline(parts)).where("s > 0").groupBy("meter_id", "day")
             .agg((F.sum("litres") / 1000).alias("volume_m3"), (F.sum("s") / 3600).alias("covered_hours")))


def night_flow(clean: DataFrame, zone: str) -> DataFrame:
    """Mean flow from 02:00 to 04:00 per meter and night, beside the median of its nights in the 28 days before.

    A leak shows as a night flow that stays above the baseline.
    """
    wall = _wall("ts", zone)
    hour = F.floor(F.pmod(micros(wall), F.lit(DAY_US)) / MICROS_PER_HOUR)
    nights = (_finite(clean).where(hour.between(2, 3)).groupBy("meter_id", utc_day(wall).alias("night"))
              .agg(F.count("*").alias("n_readings"), F.avg("v").alias("night_flow")))
    before = Window.partitionBy("meter_id").orderBy(F.unix_date("night")).rangeBetween(-BASELINE_NIGHTS, -1)
    return nights.withColumn("baseline", F.percentile("night_flow", F.lit(0.5)).over(before))


def stuck_sensor_runs(clean: DataFrame, least: int = STUCK_READINGS) -> DataFrame:
    """Stretches of at least ``least`` consecutive finite readings with exactly the same raw flow.

    Runs are found within each day; only the first and last run of a day can go on in another
    day, so a meter's history is joined up from two rows a day.
    """
    in_day = Window.partitionBy("meter_id", "day").orderBy("ts")
    d = _finite(clean, "flow_ls_raw").withColumn("day", utc_day("ts"))
    d = d.withColumn("new", F.coalesce(F.col("v") != F.lag("v").over(in_day), F.lit(True)).cast("int"))
    d = d.withColumn("run", F.sum("new").over(in_day))
    runs = d.groupBy("meter_id", "day", "run").agg(
        F.min("ts").alias("run_start"), F.max("ts").alias("run_end"), F.count("*").alias("n"), F.first("v").alias("v"))
    runs = runs.withColumn("edge", (F.col("run") == 1) | (F.col("run") == F.max("run").over(Window.partitionBy("meter_id", "day"))))
    runs = runs.where(F.col("edge") | (F.col("n") >= least))
    series = Window.partitionBy("meter_id").orderBy("run_start")
    goes_on = (F.col("run") == 1) & (F.col("v") == F.lag("v").over(series))
    runs = runs.withColumn("new", (~F.coalesce(goes_on, F.lit(False))).cast("int"))
    return (runs.withColumn("id", F.sum("new").over(series)).groupBy("meter_id", "id")
                .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"),
                     F.sum("n").alias("n_readings"), F.first("v").alias("flow_ls"))
                .where(F.col("n_readings") >= least).drop("id"))


def flow_forecast(clean: DataFrame) -> DataFrame:
    """Forecast the hourly flow of each meter's latest day (UTC) from the days before it.

    An hour's forecast is the median of its hourly means over the 28 days before, or the median
    of all hours where it has none.  Meters with readings on fewer than 7 earlier days get none.
    """
    hour = F.floor(micros("ts") / MICROS_PER_HOUR).cast("long")
    hourly = _finite(clean).groupBy("meter_id", hour.alias("h")).agg(F.avg("v").alias("v"))
    day = F.floor(F.col("h") / 24).cast("long")
    # One meter's hourly means: bounded by the calendar.
    hourly = hourly.withColumn("day", day).withColumn("last", F.max("day").over(Window.partitionBy("meter_id")))
    past = hourly.where("day < last")
    value = F.when(F.col("day") >= F.col("last") - FORECAST_DAYS, F.col("v"))
    of_hour = past.groupBy("meter_id", "last", F.pmod("h", F.lit(24)).alias("hour")).agg(
        F.median(value).alias("usual"))
    known = past.groupBy("meter_id", "last").agg(F.count_distinct("day").alias("days"), F.median("v").alias("any_hour"))
    wanted = known.where(F.col("days") >= LEAST_DAYS).withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)).cast("array<long>")))
    return wanted.join(of_hour, ["meter_id", "last", "hour"], "left").select(
        "meter_id", F.timestamp_micros((F.col("last") * 24 + F.col("hour")) * MICROS_PER_HOUR).alias("hour_start"),
        F.coalesce("usual", "any_hour").alias("forecast"))
