"""Report-order pairs: matching, data-quality labels, cleaning and turnaround."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlens.functions.modality import normalize_modality
from radlens.functions.timing import turnaround_hours, turnaround_minutes

REPORT_SIDE = ["report_id", "order_id", "report_datetime", "critical_finding_flag", "report_text"]
ORDER_SIDE = ["patient_id", "modality", "order_datetime", "location_id", "attending_physician_id"]

MISSING_REPORT_TIME = "Missing Report Time"
MISSING_ORDER_TIME = "Missing Order Time"


def join_reports_orders(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Inner equi-join of reports to orders on ``order_id``; five columns from each side.

    Every report pairs with every order row of its id, so repeated rows repeat.
    The join key is unique per order, so the shuffle is balanced; adaptive
    execution turns it into a broadcast when one side proves small at run time.
    """
    r = reports.select(*REPORT_SIDE)
    o = orders.select("order_id", *ORDER_SIDE)
    return r.join(o, "order_id", "inner").select(*REPORT_SIDE, *ORDER_SIDE)


def quality_issue_labels(pairs: DataFrame) -> DataFrame:
    """Adds ``data_quality_issue``: the first failing rule, else NULL."""
    return pairs.withColumn(
        "data_quality_issue",
        F.when(F.col("report_datetime").isNull(), F.lit(MISSING_REPORT_TIME))
        .when(F.col("order_datetime").isNull(), F.lit(MISSING_ORDER_TIME)))


def clean_rows(pairs: DataFrame) -> DataFrame:
    """Pairs with both times present.

    Written as the rules' own NULL tests rather than a filter on the CASE label,
    so the predicates can be pushed below the join into both scans.
    """
    return pairs.where(F.col("report_datetime").isNotNull() & F.col("order_datetime").isNotNull())


def with_turnaround(pairs: DataFrame) -> DataFrame:
    """Adds ``turnaround_minutes`` (BIGINT) and ``turnaround_hrs`` (DOUBLE)."""
    minutes = turnaround_minutes("report_datetime", "order_datetime")
    return pairs.withColumns({
        "turnaround_minutes": minutes,
        "turnaround_hrs": turnaround_hours("report_datetime", "order_datetime"),
    })


def measured_pairs(reports: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean pairs with normalized modality and whole-minute turnaround.

    Columns: report_id, order_id, report_datetime, order_datetime,
    critical_finding_flag, modality (normalized), raw_modality, location_id,
    attending_physician_id, patient_id, turnaround_minutes.
    """
    r = reports.select("report_id", "order_id", "report_datetime", "critical_finding_flag") \
        .where(F.col("report_datetime").isNotNull())
    o = orders.select("order_id", "patient_id", F.col("modality").alias("raw_modality"),
                      "order_datetime", "location_id", "attending_physician_id") \
        .where(F.col("order_datetime").isNotNull())
    return (r.join(o, "order_id", "inner")
            .withColumn("modality", normalize_modality("raw_modality"))
            .withColumn("turnaround_minutes", turnaround_minutes("report_datetime", "order_datetime")))
