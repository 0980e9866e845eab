"""Event-time arithmetic on epoch-millisecond columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The tumbling window of the counting job, in ms.
WINDOW_MS = 5000

# Epoch ms of 0001-01-01T00:00:00Z and 9999-12-31T23:59:59.999Z, the range a
# Spark timestamp holds. Times outside it cannot be windowed.
MIN_EVENT_MS = -62135596800000
MAX_EVENT_MS = 253402300799999


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(event_ms: str | Column, size_ms: int = WINDOW_MS) -> Column:
    """Start of the tumbling window holding ``event_ms``, floored toward minus infinity.

    ``pmod`` keeps the remainder non-negative, so -1 falls in [-size, 0).
    A time within one window of the smallest 64-bit value has no window
    start that fits, and gives null.
    """
    t = col_of(event_ms)
    return F.try_subtract(t, F.pmod(t, F.lit(size_ms).cast("long")))


def in_timestamp_range(event_ms: str | Column) -> Column:
    """True when the epoch-ms value is a time in years 1 to 9999 UTC."""
    t = col_of(event_ms)
    return t.between(MIN_EVENT_MS, MAX_EVENT_MS)


def epoch_ms(ts: str | Column) -> Column:
    """Epoch milliseconds of a timestamp, sub-millisecond digits truncated."""
    return F.unix_millis(col_of(ts))


def duration_string(ms: int) -> str:
    """A duration literal Spark's window and watermark functions accept."""
    if ms % 1000 == 0:
        return f"{ms // 1000} seconds"
    return f"{ms} milliseconds"
