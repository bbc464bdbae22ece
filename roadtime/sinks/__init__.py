"""Sinks: trace taps and table outputs."""

from roadtime.sinks.tables import write_table
from roadtime.sinks.trace import TraceRun, read_trace_lines, read_trace_run, trace_lines, trace_sink

__all__ = ["TraceRun", "read_trace_lines", "read_trace_run", "trace_lines", "trace_sink", "write_table"]
