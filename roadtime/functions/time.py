"""Event-time expressions: payload seconds to event time, and window stamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


#: Seconds whose milliseconds, window ends and stamps all fit 64 bits.
LARGEST_TIME_S = 9_000_000_000_000_000


def has_event_ms(time_s: str = "time_s") -> Column:
    """False for a time so extreme that it has no stamp in milliseconds, and so no window."""
    return F.col(time_s).between(-LARGEST_TIME_S, LARGEST_TIME_S)


def event_ms(time_s: str | Column = "time_s") -> Column:
    """Event time in milliseconds, from whole payload seconds."""
    return F.col(time_s) * F.lit(1000) if isinstance(time_s, str) else time_s * F.lit(1000)


def event_time(time_s: str | Column = "time_s", origin_s: int = 0) -> Column:
    """Event time as a timestamp, ``origin_s`` seconds after the Unix epoch plus ``time_s``.

    Batch jobs use origin 0, so the timestamp is the same instant as ``event_ms``.
    Streams shift the clock by a whole day: a stream's first watermark sits at the
    epoch and would treat rows stamped there as late.  An origin must be a multiple
    of every window size and slide, or windows would move.
    """
    col = F.col(time_s) if isinstance(time_s, str) else time_s
    return F.timestamp_seconds(col + F.lit(origin_s))


def stamp_ms(end_s: Column) -> Column:
    """The last millisecond of a window that ends (exclusive) at ``end_s`` seconds."""
    return end_s * F.lit(1000) - F.lit(1)


def end_from_stamp(window_ts_ms: str | Column = "window_ts_ms") -> Column:
    col = F.col(window_ts_ms) if isinstance(window_ts_ms, str) else window_ts_ms
    return F.floor((col + F.lit(1)) / F.lit(1000)).cast("long")


def window_end_from_struct(window: str | Column = "window", origin_s: int = 0) -> Column:
    """Window end in payload seconds, from the ``struct<start, end>`` of ``F.window``."""
    col = F.col(window) if isinstance(window, str) else window
    return (F.unix_micros(col.getField("end")) / F.lit(1_000_000)).cast("long") - F.lit(origin_s)


def sliding_window_ends(time_s: Column, size_s: int, slide_s: int) -> Column:
    """Array of the ends of every window ``[k*slide, k*slide + size)`` holding ``time_s``.

    Exact integer arithmetic with non-negative modulo, so times before zero get the
    same windows as later ones.  The array has ``ceil(size/slide)`` or one fewer entries.
    """
    last_end = time_s - F.pmod(time_s, F.lit(slide_s)) + F.lit(size_s)
    first_end = time_s - F.pmod(time_s - F.lit(size_s), F.lit(slide_s)) + F.lit(slide_s)
    return F.sequence(first_end, last_end, F.lit(slide_s).cast("long"))


def period_end(time_s: Column, period_s: int) -> Column:
    """End (exclusive) in seconds of the tumbling period holding ``time_s``."""
    return time_s - F.pmod(time_s, F.lit(period_s)) + F.lit(period_s)
