"""Time expressions: epoch conversions, elapsed spans and strict text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 'YYYY-MM-DD HH:MM:SS' with 'T' allowed as separator and an optional fraction.
NAIVE_TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}(\.\d+)?$"

MICROS_PER_HOUR = 3_600_000_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def micros(c) -> Column:
    """Microseconds since the epoch of a timestamp (elapsed-time arithmetic)."""
    return F.unix_micros(_col(c).cast("timestamp"))


def epoch_ms_to_ts(c) -> Column:
    return F.timestamp_millis(_col(c))


def ts_to_epoch_ms(c) -> Column:
    """Epoch milliseconds, truncated."""
    return F.unix_millis(_col(c).cast("timestamp"))


def elapsed_hours(later, earlier) -> Column:
    return (micros(later) - micros(earlier)) / F.lit(float(MICROS_PER_HOUR))


def utc_day(c) -> Column:
    """UTC calendar date of a timestamp, whatever the session's zone."""
    return F.date_from_unix_date(F.floor(micros(c) / F.lit(24 * MICROS_PER_HOUR)).cast("int"))


def parse_naive_time(c) -> Column:
    """Parse local wall-clock text without a zone into TIMESTAMP_NTZ.

    The text must match ``NAIVE_TIME_PATTERN`` and name a real date and time;
    anything else (empty, NULL, 'n/d', month 13) yields NULL.
    """
    c = _col(c)
    return F.when(c.rlike(NAIVE_TIME_PATTERN),
                  F.regexp_replace(c, "T", " ").try_cast("timestamp_ntz"))
