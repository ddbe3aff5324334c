"""Event-time expressions. Times are epoch milliseconds (``BIGINT``) or UTC instants."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000


def event_time(ts: str | Column = "ts") -> Column:
    """Epoch milliseconds to a ``TIMESTAMP`` instant; null stays null."""
    return F.timestamp_millis(F.col(ts) if isinstance(ts, str) else ts)


def epoch_millis(ts: str | Column) -> Column:
    """A ``TIMESTAMP`` back to epoch milliseconds."""
    return F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)


def millis_interval(ms: int) -> Column:
    """A constant day-time interval, foldable so that streaming joins can bound state."""
    return F.expr(f"INTERVAL '{ms / 1000:.3f}' SECOND")


def floor_millis(ts: str | Column, size_ms: int) -> Column:
    """Start of the ``size_ms`` bucket holding ``ts``, aligned to the epoch (floor division)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return c - F.pmod(c, F.lit(size_ms))


def utc_day(ts_ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond time, whatever the session zone."""
    c = F.col(ts_ms) if isinstance(ts_ms, str) else ts_ms
    return F.date_from_unix_date(F.floor(c / MS_PER_DAY).cast("int"))
