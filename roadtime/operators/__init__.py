"""DataFrame operators shared by batch and streaming jobs."""

from roadtime.operators.argmax import hardest_brake, with_brake_factor
from roadtime.operators.arrival import arrival_positions, is_late, lateness, with_prior_max
from roadtime.operators.join import interval_join
from roadtime.operators.projection import project_essential, strong_brake_filter
from roadtime.operators.replicate import expand_copies
from roadtime.operators.windows import closed_windows, sliding_avg_speed, window_stamps, with_window_ends

__all__ = [
    "arrival_positions",
    "closed_windows",
    "expand_copies",
    "hardest_brake",
    "interval_join",
    "is_late",
    "lateness",
    "project_essential",
    "sliding_avg_speed",
    "strong_brake_filter",
    "window_stamps",
    "with_brake_factor",
    "with_prior_max",
    "with_window_ends",
]
