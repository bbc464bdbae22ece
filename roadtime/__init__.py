"""Event-time analytics on vehicle position reports, built on Spark DataFrames.

Reads and validates report feeds, computes per-vehicle sliding-window mean speeds,
joins them to the reports that follow, flags strong braking and finds the
hardest-braking vehicle per period, on bounded tables and on streams alike.
"""

__version__ = "0.1.0"
