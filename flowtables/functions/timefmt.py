"""UTC time rendering and fixed-window bounds as column expressions.

The session time zone must be UTC (see ``flowtables.session.use_utc``);
``date_format`` and ``to_date`` render in the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
LABEL_FORMAT = "yyyyMMdd'T'HHmmss"


def utc_micros_text(ts: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss.SSSSSS' with always six fraction digits."""
    return F.date_format(_c(ts), MICROS_FORMAT)


def window_label(ts: Column | str) -> Column:
    return F.date_format(_c(ts), LABEL_FORMAT)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """later - earlier in seconds with microsecond fraction."""
    return (F.unix_micros(_c(later)) - F.unix_micros(_c(earlier))) / F.lit(1_000_000.0)


def tumbling_start(ts: Column | str, size_us: int, offset_us: int = 0) -> Column:
    """Greatest k*size+offset (microseconds after the epoch) not after ts."""
    us = F.unix_micros(_c(ts)) - F.lit(offset_us)
    start = us - F.pmod(us, F.lit(size_us)) + F.lit(offset_us)
    return F.timestamp_micros(start)


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col
