"""Date parsing and wall-clock arithmetic that never depends on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlens.functions.util import as_col

# A date string is accepted only as four-digit year, two-digit month and day,
# optionally surrounded by white space.
_ISO_DATE = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})\s*$"


def parse_iso_date(col: str | Column) -> Column:
    """Trimmed ``YYYY-MM-DD`` string to DATE; NULL for anything else.

    Impossible dates such as ``2025-02-30`` give NULL instead of failing the
    query under ANSI mode.
    """
    c = as_col(col)
    core = F.regexp_extract(c, _ISO_DATE, 1)
    return F.when(core != "", F.try_to_date(core, "yyyy-MM-dd"))


def is_blank(col: str | Column) -> Column:
    """NULL or only white space."""
    c = as_col(col)
    return c.isNull() | (F.regexp_replace(c, r"\s", "") == "")


def wall_clock_micros(col: str | Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a TIMESTAMP_NTZ wall-clock value.

    Built from the calendar date and the time fields, so it is the same in every
    session time zone and across daylight-saving changes.
    """
    c = as_col(col)
    seconds = F.date_part(F.lit("SECOND"), c)  # seconds with microsecond fraction
    return (F.unix_date(F.to_date(c)).cast("long") * F.lit(86_400_000_000)
            + F.hour(c).cast("long") * F.lit(3_600_000_000)
            + F.minute(c).cast("long") * F.lit(60_000_000)
            + (seconds * F.lit(1_000_000)).cast("long"))


def wall_clock_to_instant(col: str | Column) -> Column:
    """A TIMESTAMP whose UTC reading equals the wall-clock value.

    Streaming watermarks need a TIMESTAMP column; this keeps event-time windows
    aligned to wall-clock days whatever the session zone is.
    """
    return F.timestamp_micros(wall_clock_micros(col))


def age_in_years(birth: str | Column, at: str | Column) -> Column:
    """Completed years from ``birth`` to ``at``; a year completes on the birthday.

    A 29 February birthday completes on 1 March in other years. Negative when
    ``at`` precedes ``birth``.
    """
    b, a = as_col(birth), as_col(at)
    before_birthday = (F.month(a) * 100 + F.dayofmonth(a)) < (F.month(b) * 100 + F.dayofmonth(b))
    return (F.year(a) - F.year(b) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def ntz_literal(value) -> Column:
    """A TIMESTAMP_NTZ literal from a ``datetime`` or ISO string, without any zone conversion."""
    text = value.isoformat(sep=" ") if hasattr(value, "isoformat") else str(value)
    return F.lit(text).cast("timestamp_ntz")
