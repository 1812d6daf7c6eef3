"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from meterflow.functions.values import clamp, finite_or_null, is_finite, CLAMP_BOUND
from meterflow.functions.times import (
    elapsed_hours, epoch_ms_to_ts, micros, parse_naive_time, ts_to_epoch_ms, utc_day,
)

__all__ = [
    "clamp", "finite_or_null", "is_finite", "CLAMP_BOUND",
    "elapsed_hours", "epoch_ms_to_ts", "micros", "parse_naive_time", "ts_to_epoch_ms", "utc_day",
]
