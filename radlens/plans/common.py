"""Defaults shared by the jobs."""

from __future__ import annotations

from datetime import datetime

# Reporting instant used when a caller gives none. Scheduled runs pass their
# own instant; a fixed default keeps reruns and comparisons reproducible.
DEFAULT_AS_OF = datetime(2025, 12, 24, 0, 0, 0)
DEFAULT_DAYS_BACK = 7


def as_datetime(value) -> datetime:
    """A naive ``datetime`` from a ``datetime`` or ISO string; None means the default instant."""
    if value is None:
        return DEFAULT_AS_OF
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return datetime.fromisoformat(str(value))
