"""Row filters: quality threshold, report lookback window and the emptiness guard."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlens.functions.dates import ntz_literal


class NoRecentReportsError(ValueError):
    """Raised when the lookback window holds no report."""


def quality_filter(studies: DataFrame, min_quality: int = 0) -> DataFrame:
    """Studies with ``quality_score >= min_quality``; a NULL score never passes.

    A bare column-versus-literal comparison, so it reaches the Parquet scan as a
    pushed filter.
    """
    return studies.where(F.col("quality_score") >= F.lit(int(min_quality)))


def lookback_bounds(as_of: datetime, days_back: int) -> tuple[datetime, datetime]:
    """Inclusive (low, high) bounds of a lookback window ending at ``as_of``."""
    return as_of - timedelta(days=days_back), as_of


def lookback_filter(reports: DataFrame, as_of: datetime, days_back: int = 7,
                    column: str = "report_datetime") -> DataFrame:
    """Rows with ``as_of - days_back days <= column <= as_of``; NULL times drop out.

    Bounds are TIMESTAMP_NTZ literals of the column's own type, so the range is
    pushed into the Parquet scan and no time-zone conversion happens.
    """
    low, high = lookback_bounds(as_of, days_back)
    c = F.col(column)
    return reports.where((c >= ntz_literal(low)) & (c <= ntz_literal(high)))


def require_rows(df: DataFrame, message: str = "The requested period holds no signed reports.") -> DataFrame:
    """Return ``df`` unchanged, or raise :class:`NoRecentReportsError` when it is empty.

    ``isEmpty`` stops at the first row found, so this costs at most one partition scan
    when rows exist.
    """
    if df.isEmpty():
        raise NoRecentReportsError(message)
    return df
