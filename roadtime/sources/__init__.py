"""Sources: typed report tables and delivered report text files."""
from roadtime.sources.tables import read_position_reports, typed_reports

__all__ = [
    "read_position_reports",
    "typed_reports",
]
