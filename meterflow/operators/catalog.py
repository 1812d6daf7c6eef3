"""Registry views: catalog search, map markers, stream sources, status lights,
detail pages, the fleet dashboard and referential checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.times import elapsed_hours, micros
from meterflow.functions.values import is_finite
from meterflow.operators import curves, summaries
from meterflow.operators.lookup import lookup
from meterflow.schemas import HOUR_US

STATUSES = ["green", "orange", "red", "gray"]
RED_AFTER_HOURS = 6.0
ORANGE_AFTER_HOURS = 2.0
UNKNOWN_METER_NAME = "Unknown Misuratore"
TITLE_PREFIX = "Misuratore "


def simple_lower(text: Column) -> Column:
    """Lower case, one character for one: without the dot left over from a Turkish I or a special last sigma."""
    return F.lower(F.translate(text, "\u0130\u03a3", "i\u03c3"))


def meter_catalog(meters: DataFrame, term: str = "", state: str = "all") -> DataFrame:
    """Meters whose id, name or location contains ``term`` (case-insensitive), by active state."""
    q = simple_lower(F.lit(term))
    hit = F.lit(False)
    for c in ("meter_id", "name", "location"):
        hit = hit | F.coalesce(simple_lower(F.col(c)).contains(q), F.lit(False))
    d = meters.where(hit)
    if state == "active":
        d = d.where(F.col("is_active"))
    elif state == "inactive":
        d = d.where(~F.col("is_active"))
    return d.select("meter_id", "name", "location", "is_active")


def _usable(c: str):
    return F.col(c).isNotNull() & ~F.isnan(c) & (F.col(c) != 0)


def geolocated_meters(meters: DataFrame) -> DataFrame:
    """Meters with both coordinates present, not NaN and not 0, labelled active/inactive."""
    status = F.when(F.col("is_active"), F.lit("active")).otherwise(F.lit("inactive"))
    return (meters.where(_usable("latitude") & _usable("longitude"))
                  .select("meter_id", "name", "latitude", "longitude", status.alias("status")))


def streamable_meters(meters: DataFrame) -> DataFrame:
    """Meters with a non-empty connection string and consumer group, active or not."""
    def ok(c):
        return F.col(c).isNotNull() & (F.col(c) != "")

    return (meters.where(ok("eventhub_connection_string") & ok("eventhub_consumer_group"))
                  .select("meter_id", "name", "eventhub_connection_string", "eventhub_consumer_group"))


def status_of(age_hours) -> F.Column:
    return (F.when(age_hours.isNull(), F.lit("gray"))
             .when(age_hours > RED_AFTER_HOURS, F.lit("red"))
             .when(age_hours > ORANGE_AFTER_HOURS, F.lit("orange"))
             .otherwise(F.lit("green")))


def meter_freshness(meters: DataFrame, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Status light per registered meter from the age of its latest reading at ``as_of``."""
    last = summaries.last_seen(clean.select("meter_id", "ts"))
    age = elapsed_hours(F.lit(as_of), F.col("last_ts"))
    return (meters.select("meter_id").join(last, "meter_id", "left")
                  .select("meter_id", "last_ts", age.alias("age_hours"), status_of(age).alias("status")))


def fleet_status_summary(spark: SparkSession, meters: DataFrame, clean: DataFrame,
                         as_of: dt.datetime) -> DataFrame:
    """Registered meters per (status, is_active), all eight combinations present."""
    fresh = meter_freshness(meters.select("meter_id"), clean, as_of)
    counts = (fresh.join(meters.select("meter_id", "is_active"), "meter_id")
                   .groupBy("status", "is_active").agg(F.count(F.lit(1)).alias("n_meters")))
    combos = spark.createDataFrame([(s, a) for s in STATUSES for a in (True, False)],
                                   "status string, is_active boolean")
    return (combos.join(counts, ["status", "is_active"], "left")
                  .select("status", "is_active", F.coalesce("n_meters", F.lit(0)).cast("long").alias("n_meters")))


def meter_detail(meters: DataFrame, clean: DataFrame) -> DataFrame:
    """Detail figures for every registered or reporting meter.

    The readings are read twice: for each meter's last times, and for all figures together.
    """
    rows = clean.select("meter_id", "ts", F.when(
        is_finite("flow_ls_smoothed") & ~F.coalesce("is_outlier", F.lit(False)), F.col("flow_ls_smoothed")).alias("flow"))
    valid = F.col("flow").isNotNull()
    last = lookup(rows.groupBy("meter_id").agg(
        F.max(micros("ts")).alias("_latest"), F.max(F.when(valid, micros("ts"))).alias("_last")))
    day = F.lit(24 * HOUR_US)
    figures = rows.join(last, "meter_id").groupBy("meter_id").agg(
        F.nullif(F.count("flow"), F.lit(0)).alias("total_measurements"),
        F.avg(F.when(micros("ts") >= F.col("_last") - day, F.col("flow"))).alias("avg_24h"),
        F.avg("flow").alias("avg_all_time"), F.count_if(micros("ts") >= F.col("_latest") - day).alias("n_points_24h"))
    ids = meters.select("meter_id").unionByName(last.select("meter_id")).distinct()
    name = F.coalesce(F.col("name"), F.lit(UNKNOWN_METER_NAME))
    reg = meters.select("meter_id", "name", "location", "is_active")
    return (ids.join(reg, "meter_id", "left").join(figures, "meter_id", "left")
               .select("meter_id", name.alias("name"), F.concat(F.lit(TITLE_PREFIX), name).alias("title"),
                       "location", "is_active", "total_measurements", "avg_24h", "avg_all_time",
                       F.coalesce("n_points_24h", F.lit(0)).cast("long").alias("n_points_24h")))


def meter_dashboard(meters: DataFrame, clean: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One overview row per registered meter: statistics, Q80 and status light."""
    stats = summaries.meter_stats(clean).select("meter_id", "total_measurements", "avg_24h", "avg_all_time")
    q80 = curves.flow_at_exceedance(curves.duration_curve(clean, meters))
    fresh = meter_freshness(meters, clean, as_of).select("meter_id", "status")
    return (meters.select("meter_id", "name", "is_active")
                  .join(stats, "meter_id", "left").join(q80, "meter_id", "left").join(fresh, "meter_id", "left")
                  .select("meter_id", "name", "is_active", "total_measurements", "avg_24h", "avg_all_time",
                          "q80", "status"))


def orphan_histogram_rows(hist: DataFrame, meters: DataFrame) -> DataFrame:
    """Stored histogram rows of meters missing from the registry."""
    return (hist.join(meters.select("meter_id"), "meter_id", "left_anti")
                .select("meter_id", "window_start", "window_end", "bin_index", "updated_at"))


def orphan_readings(clean: DataFrame, meters: DataFrame) -> DataFrame:
    """Reporting devices absent from the registry; aggregated before the anti-join."""
    per_meter = clean.groupBy("meter_id").agg(F.count(F.lit(1)).alias("n_rows"), F.min("ts").alias("first_ts"),
                                              F.max("ts").alias("last_ts"))
    return per_meter.join(meters.select("meter_id"), "meter_id", "left_anti")


def registered_readings(clean: DataFrame, meters: DataFrame) -> DataFrame:
    return (clean.join(meters.select("meter_id"), "meter_id", "left_semi")
                 .select("meter_id", "ts", "flow_ls_smoothed", "is_outlier"))
