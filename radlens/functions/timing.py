"""Order-to-report turnaround at whole-minute wall-clock resolution."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from radlens.functions.dates import wall_clock_micros
from radlens.functions.util import as_col


def _minute_index(ts: Column) -> Column:
    """Minutes since 1970-01-01 00:00 of the wall-clock value, seconds dropped."""
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(1440)
            + F.hour(ts).cast("long") * F.lit(60) + F.minute(ts).cast("long"))


def turnaround_minutes(report_ts: str | Column, order_ts: str | Column) -> Column:
    """Whole minutes from order to report: ``1440*days + 60*hours + minutes``.

    Seconds are dropped from each time separately (10:00:59 to 10:01:00 is one
    minute) and daylight-saving changes are ignored. Negative when the report
    precedes the order. BIGINT, so sums are exact and order independent.
    """
    return _minute_index(as_col(report_ts)) - _minute_index(as_col(order_ts))


def turnaround_hours(report_ts: str | Column, order_ts: str | Column) -> Column:
    """:func:`turnaround_minutes` divided by 60, as DOUBLE."""
    return turnaround_minutes(report_ts, order_ts) / F.lit(60.0)


def hours_between_exact(later: str | Column, earlier: str | Column) -> Column:
    """Hours between two wall-clock timestamps, exact to the microsecond."""
    return (wall_clock_micros(later) - wall_clock_micros(earlier)) / F.lit(3_600_000_000.0)


def minutes_between_exact(later: str | Column, earlier: str | Column) -> Column:
    """Minutes between two wall-clock timestamps, exact to the microsecond."""
    return (wall_clock_micros(later) - wall_clock_micros(earlier)) / F.lit(60_000_000.0)
