"""Date and time expressions over Unix seconds. All use UTC, regardless of the session time zone."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400

# About 30,000 years, in whole days.
_WATERMARK_SHIFT = 11_000_000 * DAY


def hour_of_day(ts_col: str = "ts") -> Column:
    """Return the hour from 0 to 23, including for timestamps before 1970."""
    return F.pmod(F.floor(F.col(ts_col) / HOUR % 24), F.lit(24))


def hour_start(ts_col: str = "ts") -> Column:
    """Truncate the timestamp to the hour, returning null on 64-bit overflow."""
    return F.try_multiply(F.floor(F.col(ts_col) / HOUR), F.lit(HOUR)).alias(
        "hour_start"
    )


def event_day(ts_col: str = "ts") -> Column:
    """Return the date, or null if the timestamp is outside the supported date range."""
    return F.date_from_unix_date(F.floor(F.col(ts_col) / DAY).try_cast("int")).alias(
        "event_day"
    )


def watermark_time(ts_col: str = "ts") -> Column:
    """Return `ts_col` as a shifted timestamp in whole seconds, for watermarking only.

    Watermarks start at 1970 and would drop a stream's first rows if their clocks are unset, so the
    timestamp is shifted by whole days and clamped to stay within the supported timestamp range.
    """
    seconds = F.least(
        F.greatest(F.floor(ts_col), F.lit(1 - _WATERMARK_SHIFT)),
        F.lit(_WATERMARK_SHIFT),
    )
    return F.timestamp_seconds(seconds + _WATERMARK_SHIFT)


def watermark_ms_after(ts: float) -> int:
    """Return the smallest `watermark_time` watermark, in milliseconds, that only times after `ts` can produce."""
    return 1000 * (
        math.floor(min(max(ts, 1 - _WATERMARK_SHIFT), _WATERMARK_SHIFT))
        + 1
        + _WATERMARK_SHIFT
    )
