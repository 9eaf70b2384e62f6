"""Time expressions at a fixed UTC offset, independent of the session zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MILLIS_PER_DAY = 86_400_000
# Epoch milliseconds Spark's timestamps can hold; other times format as null.
MAX_ABS_MILLIS = 9_000_000_000_000_000
DEFAULT_OFFSET_MINUTES = 8 * 60  # UTC+08:00, the zone of the click and login feeds


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_div(a, b: int) -> Column:
    """Integer division rounding toward negative infinity."""
    a = _col(a)
    # a - pmod(a, b) is an exact multiple of b, so the division is exact.
    return ((a - F.pmod(a, F.lit(b))) / F.lit(b)).cast("long")


def _offset_text(offset_minutes: int) -> str:
    sign = "+" if offset_minutes >= 0 else "-"
    hours, minutes = divmod(abs(offset_minutes), 60)
    return f"{sign}{hours:02d}{minutes:02d}"


def _local_wall_clock(ms, offset_minutes: int) -> Column:
    """Local wall-clock time of epoch milliseconds as a zone-less timestamp."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MILLISECOND", _col(ms) + F.lit(offset_minutes * 60_000), epoch)


def format_local_millis(ms, offset_minutes: int = DEFAULT_OFFSET_MINUTES,
                        pattern: str = "yyyy-MM-dd'T'HH:mm:ss.SSS", with_offset: bool = True) -> Column:
    """Epoch milliseconds written in local time at a fixed offset, by default
    like ``2025-06-01T08:00:00.000+0800``."""
    ms = _col(ms)
    wall = F.when(F.abs(ms) < F.lit(MAX_ABS_MILLIS), _local_wall_clock(ms, offset_minutes))
    text = F.date_format(wall, pattern)
    # Years past 9999 are written as plain digits, without the ISO sign.
    text = F.regexp_replace(text, r"^\+", "")
    if with_offset:
        text = F.concat(text, F.lit(_offset_text(offset_minutes)))
    return text


def local_day_of_millis(ms, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Calendar date of epoch milliseconds at a fixed UTC offset."""
    shifted = F.try_add(_col(ms), F.lit(offset_minutes * 60_000))
    return F.date_from_unix_date(floor_div(shifted, MILLIS_PER_DAY).try_cast("int"))


def local_day_of_seconds(seconds, offset_minutes: int = DEFAULT_OFFSET_MINUTES) -> Column:
    """Calendar date of epoch seconds at a fixed UTC offset."""
    shifted = F.try_add(_col(seconds), F.lit(offset_minutes * 60))
    return F.date_from_unix_date(floor_div(shifted, 86_400).try_cast("int"))
