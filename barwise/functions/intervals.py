"""Interval labels, their true lengths, and bucket alignment."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

SECOND = 1000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR
WEEK = 7 * DAY
# Weekly buckets start on Mondays; 1970-01-01 was a Thursday, four days after one.
WEEK_OFFSET = 4 * DAY

# Kline interval labels and their lengths in milliseconds.
INTERVAL_MS = {
    "1s": SECOND,
    "1m": MINUTE, "3m": 3 * MINUTE, "5m": 5 * MINUTE, "15m": 15 * MINUTE, "30m": 30 * MINUTE,
    "1h": HOUR, "2h": 2 * HOUR, "4h": 4 * HOUR, "6h": 6 * HOUR, "8h": 8 * HOUR, "12h": 12 * HOUR,
    "1d": DAY, "3d": 3 * DAY,
    "1w": WEEK,
}


def interval_ms(label: str) -> int:
    """Length in ms of one interval label."""
    try:
        return INTERVAL_MS[label]
    except KeyError:
        raise ValueError(f"unknown interval {label!r}") from None


def interval_ms_col(label: Column) -> Column:
    """Length in ms of the interval named in a column; NULL for unknown labels."""
    expr = None
    for name, ms in INTERVAL_MS.items():
        expr = (F.when(label == name, F.lit(ms).cast("long")) if expr is None
                else expr.when(label == name, F.lit(ms).cast("long")))
    return expr


def bucket_start_ms(ts_ms: Column, length_ms: int) -> Column:
    """Start (ms) of the aligned bucket of ``length_ms`` holding ``ts_ms``.

    Buckets start at multiples of the length since the epoch, weekly ones on Mondays.
    """
    offset = WEEK_OFFSET if length_ms == WEEK else 0
    return F.floor((ts_ms - F.lit(offset)) / F.lit(length_ms)) * F.lit(length_ms) + F.lit(offset)
