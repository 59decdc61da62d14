"""SQL text fragments shared by the reference SQL of the jobs (DuckDB dialect).

The reference SQL states each job's result independently of the DataFrame
code, over the tables registered as views under their own names.
"""

from __future__ import annotations


def iso_date(col: str) -> str:
    """Trimmed YYYY-MM-DD string to DATE, NULL otherwise."""
    return (f"TRY_CAST(regexp_extract({col}, '^\\s*([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})\\s*$', 1) AS DATE)")


def modality_group(col: str) -> str:
    """CASE expression mapping a raw modality code to its reporting group."""
    return (f"CASE WHEN {col} IN ('XR', 'XRAY', 'X-RAY') THEN 'XRAY' WHEN {col} = 'CT' THEN 'CT' "
            f"WHEN {col} IN ('MRI', 'MR') THEN 'MRI' WHEN {col} IN ('US', 'ULTRASOUND') THEN 'US' "
            f"ELSE 'OTHER' END")


def turnaround_minutes(report: str, order: str) -> str:
    """Whole-minute wall-clock difference, report minus order."""
    return (f"(date_diff('day', CAST({order} AS DATE), CAST({report} AS DATE)) * 1440 "
            f"+ (hour({report}) - hour({order})) * 60 + (minute({report}) - minute({order})))")


def clean_pairs(where: str = "TRUE") -> str:
    """Report-order pairs with both times, normalized modality and turnaround minutes."""
    return f"""
    SELECT r.report_id, r.order_id, r.report_datetime, r.critical_finding_flag, r.report_text,
           o.patient_id, o.modality AS raw_modality, {modality_group('o.modality')} AS modality,
           o.order_datetime, o.location_id, o.attending_physician_id,
           {turnaround_minutes('r.report_datetime', 'o.order_datetime')} AS minutes
    FROM reports r JOIN exam_orders o ON r.order_id = o.order_id
    WHERE r.report_datetime IS NOT NULL AND o.order_datetime IS NOT NULL AND ({where})"""


def final_run_events() -> str:
    """Distinct events ranked per run; rank 1 is the run's final event."""
    return """
    SELECT *, row_number() OVER (
        PARTITION BY job_id
        ORDER BY (status IN ('SUCCESS', 'FAILED')) DESC, (status = 'STARTED') DESC,
                 (end_time IS NOT NULL) DESC, end_time DESC, (status = 'FAILED') DESC,
                 start_time DESC, job_name DESC, error_message DESC NULLS LAST) AS rk
    FROM (SELECT DISTINCT * FROM run_audit)"""
