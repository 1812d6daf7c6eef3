"""Table layouts, measure-name mapping and chart range settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Raw measure names as the meters send them -> wide reading column.
# The mapping is irregular on purpose (heat flow and supplying temperature
# channels are numbered differently on the device than in the table).
MEASURE_COLUMNS = {
    "Instant flow rate 1": "instant_flow_rate_1",
    "Instant flow rate 2": "instant_flow_rate_2",
    "Fluid velocity 1": "fluid_velocity_1",
    "Fluid velocity 2": "fluid_velocity_2",
    "Instant heat flow rate": "instant_heat_flow_rate_1",
    "Instant heat flow rate 1": "instant_heat_flow_rate_2",
    "Return water temperature 1": "return_water_temperature_1",
    "Return water temperature 2": "return_water_temperature_2",
    "Supplying water temperature": "supplying_water_temperature_1",
    "Supplying water temperature 1": "supplying_water_temperature_2",
}

# Wide measure columns in table order.
WIDE_MEASURES = [
    "instant_flow_rate_1", "instant_flow_rate_2",
    "fluid_velocity_1", "fluid_velocity_2",
    "instant_heat_flow_rate_1", "instant_heat_flow_rate_2",
    "return_water_temperature_1", "return_water_temperature_2",
    "supplying_water_temperature_1", "supplying_water_temperature_2",
]

# The flow channel the cleaning job filters.
CLEAN_SOURCE_COLUMN = "instant_flow_rate_2"

CLEAN_COLUMNS = ["meter_id", "ts", "flow_ls_raw", "flow_ls_smoothed", "is_outlier",
                 "window_median", "thresholds"]

STATS_COLUMNS = ["meter_id", "total_measurements", "first_measurement", "last_measurement",
                 "avg_24h", "avg_7d", "avg_30d", "avg_360d", "avg_all_time"]

RAW_SCHEMA = T.StructType([
    T.StructField("meter_id", T.StringType()),
    T.StructField("group_name", T.StringType()),
    T.StructField("parent_timestamp", T.LongType()),
    T.StructField("parent_timestamp_ms", T.LongType()),
    T.StructField("measure_name", T.StringType()),
    T.StructField("raw_data", T.DoubleType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("measure_timestamp", T.LongType()),
    T.StructField("measure_timestamp_ms", T.LongType()),
])

ENVELOPE_SCHEMA = T.StructType([
    T.StructField("event_seq", T.LongType(), False),
    T.StructField("partition_id", T.IntegerType()),
    T.StructField("arrival_ts", T.TimestampType(), False),
    T.StructField("body", T.StringType()),
])

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


@dataclass(frozen=True)
class RangeSpec:
    """A chart range: how far back from a meter's last reading, the point cap
    of the stride sampler, the gap threshold and the stored mean it shows."""
    key: str
    span_us: int | None
    cap: int | None
    gap_us: int
    average_column: str | None
    long_range: bool  # break markers get a midpoint time


# Chart range keys.  Unknown keys fall back to OTHER_RANGE.
RANGES = {
    "24h": RangeSpec("24h", 24 * HOUR_US, None, 2 * HOUR_US, "avg_24h", False),
    "7d": RangeSpec("7d", 7 * DAY_US, 10_000, 2 * HOUR_US, "avg_7d", False),
    "1m": RangeSpec("1m", 30 * DAY_US, 10_000, 2 * HOUR_US, "avg_30d", False),
    "6m": RangeSpec("6m", 182 * DAY_US, 10_000, 3 * DAY_US, None, True),
    "1y": RangeSpec("1y", 365 * DAY_US, 10_000, 3 * DAY_US, "avg_360d", True),
    "all": RangeSpec("all", None, 20_000, 3 * DAY_US, "avg_all_time", True),
}
OTHER_RANGE = RangeSpec("other", None, 25_000, 2 * HOUR_US, None, False)


def range_spec(key: str) -> RangeSpec:
    return RANGES.get(key, OTHER_RANGE)
