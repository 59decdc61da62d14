"""Column expressions shared by the jobs. All are built-in Spark expressions
except the strict XML reader, which needs Python's XML parser."""

from radlens.functions.dates import age_in_years, parse_iso_date, wall_clock_micros
from radlens.functions.modality import MODALITY_GROUPS, normalize_modality
from radlens.functions.timing import hours_between_exact, turnaround_hours, turnaround_minutes

__all__ = [
    "MODALITY_GROUPS",
    "age_in_years",
    "hours_between_exact",
    "normalize_modality",
    "parse_iso_date",
    "turnaround_hours",
    "turnaround_minutes",
    "wall_clock_micros",
]
