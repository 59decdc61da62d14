"""Declared schemas of the imaging tables as they are stored.

Files make every column nullable, so the NOT NULL declarations are kept
separately in :data:`NOT_NULL` and checked by the loaders instead of being
trusted.
"""

from __future__ import annotations

from pyspark.sql import types as T

STUDIES = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("modality", T.StringType()),
    T.StructField("study_date", T.StringType()),
    T.StructField("quality_score", T.IntegerType()),
    T.StructField("report_xml", T.StringType()),
])

PATIENTS = T.StructType([
    T.StructField("patient_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("dob", T.StringType()),
    T.StructField("gender", T.StringType()),
])

REPORTS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("report_datetime", T.TimestampNTZType()),
    T.StructField("critical_finding_flag", T.BooleanType()),
    T.StructField("report_text", T.StringType()),
])

EXAM_ORDERS = T.StructType([
    T.StructField("order_id", T.LongType()),
    T.StructField("patient_id", T.LongType()),
    T.StructField("modality", T.StringType()),
    T.StructField("order_datetime", T.TimestampNTZType()),
    T.StructField("location_id", T.LongType()),
    T.StructField("attending_physician_id", T.LongType()),
])

PHYSICIANS = T.StructType([
    T.StructField("physician_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

LOCATIONS = T.StructType([
    T.StructField("location_id", T.LongType()),
    T.StructField("location_name", T.StringType()),
])

RUN_AUDIT = T.StructType([
    T.StructField("job_id", T.StringType()),
    T.StructField("job_name", T.StringType()),
    T.StructField("start_time", T.TimestampNTZType()),
    T.StructField("end_time", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("error_message", T.StringType()),
])

SCANNERS = T.StructType([
    T.StructField("scanner_id", T.LongType()),
    T.StructField("scanner_name", T.StringType()),
    T.StructField("modality", T.StringType()),
    T.StructField("location_id", T.LongType()),
])

ACQUISITIONS = T.StructType([
    T.StructField("study_id", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("scanner_id", T.LongType()),
    T.StructField("acquired_at", T.TimestampNTZType()),
])

CRITICAL_NOTIFICATIONS = T.StructType([
    T.StructField("report_id", T.LongType()),
    T.StructField("notified_at", T.TimestampNTZType()),
    T.StructField("acknowledged_at", T.TimestampNTZType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "studies": STUDIES,
    "patients": PATIENTS,
    "reports": REPORTS,
    "exam_orders": EXAM_ORDERS,
    "physicians": PHYSICIANS,
    "locations": LOCATIONS,
    "run_audit": RUN_AUDIT,
    "scanners": SCANNERS,
    "acquisitions": ACQUISITIONS,
    "critical_notifications": CRITICAL_NOTIFICATIONS,
}

# Columns each table declares NOT NULL, in declaration order.
NOT_NULL: dict[str, list[str]] = {
    "studies": ["study_id", "patient_id", "modality", "study_date", "quality_score", "report_xml"],
    "patients": ["patient_id", "name", "dob", "gender"],
    "reports": ["report_id", "order_id", "report_datetime", "critical_finding_flag", "report_text"],
    "exam_orders": ["order_id", "patient_id", "modality", "location_id", "attending_physician_id"],
    "physicians": ["physician_id", "name"],
    "locations": ["location_id", "location_name"],
    "run_audit": ["job_id", "job_name", "start_time", "status"],
}
