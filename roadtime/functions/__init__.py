"""Column expressions: event time, window stamps, 32-bit speed math, record text."""

from roadtime.functions.render import float_text, record_text, render_records, trace_line
from roadtime.functions.speed import brake_factor, mean_speed, mean_speed_of
from roadtime.functions.time import (
    end_from_stamp,
    event_ms,
    event_time,
    period_end,
    sliding_window_ends,
    stamp_ms,
    window_end_from_struct,
)

__all__ = [
    "brake_factor",
    "end_from_stamp",
    "event_ms",
    "event_time",
    "float_text",
    "mean_speed",
    "mean_speed_of",
    "period_end",
    "record_text",
    "render_records",
    "sliding_window_ends",
    "stamp_ms",
    "trace_line",
    "window_end_from_struct",
]
