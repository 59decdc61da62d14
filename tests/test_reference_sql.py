"""Every job with reference SQL gives the same multiset of rows as DuckDB running it."""

import os

import pytest

from radlens.plans import capacity, coordination, incremental, ingest, operations, pathways, runs, studies, timeline, turnaround
from radlens.streaming import jobs as streaming
from radlens.streaming import tracking

from tests.compare import diff, duckdb_rows, spark_rows

JOBS = [
    (timeline.patient_timeline, timeline.TIMELINE_SQL),
    (turnaround.turnaround_summary, turnaround.TURNAROUND_SUMMARY_SQL),
    (ingest.load_studies, ingest.LOAD_STUDIES_SQL),
    (ingest.load_patients, ingest.LOAD_PATIENTS_SQL),
    (ingest.load_typed_tables, ingest.LOAD_TYPED_TABLES_SQL),
    (runs.run_audit_log, runs.RUN_AUDIT_LOG_SQL),
    (ingest.reports_ingest_quarantine, ingest.REPORTS_INGEST_QUARANTINE_SQL),
    (ingest.orders_ingest_quarantine, ingest.ORDERS_INGEST_QUARANTINE_SQL),
    (turnaround.backfill_daily_summaries, turnaround.BACKFILL_DAILY_SUMMARIES_SQL),
    (ingest.partitioned_study_archive, ingest.PARTITIONED_STUDY_ARCHIVE_SQL),
    (turnaround.summary_diff_vs_previous, turnaround.SUMMARY_DIFF_VS_PREVIOUS_SQL),
    (ingest.cast_study_dates, ingest.CAST_STUDY_DATES_SQL),
    (turnaround.require_rows, turnaround.REQUIRE_ROWS_SQL),
    (timeline.quality_filter, timeline.QUALITY_FILTER_SQL),
    (turnaround.lookback_filter, turnaround.LOOKBACK_FILTER_SQL),
    (turnaround.quality_issue_labels, turnaround.QUALITY_ISSUE_LABELS_SQL),
    (turnaround.clean_rows, turnaround.CLEAN_ROWS_SQL),
    (turnaround.normalize_modality_codes, turnaround.NORMALIZE_MODALITY_SQL),
    (timeline.join_patients, timeline.JOIN_PATIENTS_SQL),
    (turnaround.join_reports_orders, turnaround.JOIN_REPORTS_ORDERS_SQL),
    (turnaround.lookup_physician, turnaround.LOOKUP_PHYSICIAN_SQL),
    (turnaround.lookup_location, turnaround.LOOKUP_LOCATION_SQL),
    (turnaround.turnaround_hours_per_pair, turnaround.TURNAROUND_HOURS_SQL),
    (timeline.latest_study_by_modality, timeline.LATEST_STUDY_BY_MODALITY_SQL),
    (timeline.studies_per_patient, timeline.STUDIES_PER_PATIENT_SQL),
    (turnaround.study_volume, turnaround.STUDY_VOLUME_SQL),
    (turnaround.mean_turnaround, turnaround.MEAN_TURNAROUND_SQL),
    (turnaround.critical_findings, turnaround.CRITICAL_FINDINGS_SQL),
    (studies.days_since_last_study, studies.DAYS_SINCE_LAST_STUDY_SQL),
    (ingest.duplicate_patient_ids, ingest.DUPLICATE_PATIENT_IDS_SQL),
    (ingest.orphan_reports, ingest.ORPHAN_REPORTS_SQL),
    (operations.overdue_orders, operations.OVERDUE_ORDERS_SQL),
    (operations.addendum_reports, operations.ADDENDUM_REPORTS_SQL),
    (ingest.referential_integrity_report, ingest.REFERENTIAL_INTEGRITY_REPORT_SQL),
    (ingest.null_violation_scorecard, ingest.NULL_VIOLATION_SCORECARD_SQL),
    (ingest.modality_code_audit, ingest.MODALITY_CODE_AUDIT_SQL),
    (operations.daily_turnaround_trend, operations.DAILY_TURNAROUND_TREND_SQL),
    (operations.rolling_7day_turnaround, operations.ROLLING_7DAY_TURNAROUND_SQL),
    (operations.turnaround_sla_breach, operations.TURNAROUND_SLA_BREACH_SQL),
    (turnaround.summary_rollup, turnaround.SUMMARY_ROLLUP_SQL),
    (operations.modality_mix_by_location, operations.MODALITY_MIX_BY_LOCATION_SQL),
    (operations.physician_critical_rate, operations.PHYSICIAN_CRITICAL_RATE_SQL),
    (operations.top_physicians_by_volume, operations.TOP_PHYSICIANS_BY_VOLUME_SQL),
    (operations.physician_hourly_workload, operations.PHYSICIAN_HOURLY_WORKLOAD_SQL),
    (operations.turnaround_histogram, operations.TURNAROUND_HISTOGRAM_SQL),
    (operations.report_length_stats, operations.REPORT_LENGTH_STATS_SQL),
    (studies.patient_age_at_study, studies.PATIENT_AGE_AT_STUDY_SQL),
    (studies.age_band_modality_counts, studies.AGE_BAND_MODALITY_COUNTS_SQL),
    (studies.repeat_imaging_30d, studies.REPEAT_IMAGING_30D_SQL),
    (studies.imaging_episodes, studies.IMAGING_EPISODES_SQL),
    (studies.study_gap_stats, studies.STUDY_GAP_STATS_SQL),
    (studies.first_last_study, studies.FIRST_LAST_STUDY_SQL),
    (studies.quality_score_histogram, studies.QUALITY_SCORE_HISTOGRAM_SQL),
    (studies.quality_outliers_by_modality, studies.QUALITY_OUTLIERS_BY_MODALITY_SQL),
    (studies.study_order_match, studies.STUDY_ORDER_MATCH_SQL),
    (operations.report_text_search, operations.REPORT_TEXT_SEARCH_SQL),
    (runs.run_duration_stats, runs.RUN_DURATION_STATS_SQL),
    (runs.stuck_runs, runs.STUCK_RUNS_SQL),
    (operations.turnaround_by_order_hour, operations.TURNAROUND_BY_ORDER_HOUR_SQL),
    (operations.delayed_critical_results, operations.DELAYED_CRITICAL_RESULTS_SQL),
    (operations.physician_turnaround_percentiles, operations.PHYSICIAN_TURNAROUND_PERCENTILES_SQL),
    (operations.unflagged_critical_reports, operations.UNFLAGGED_CRITICAL_REPORTS_SQL),
    (operations.report_completion_funnel, operations.REPORT_COMPLETION_FUNNEL_SQL),
    (coordination.critical_result_notification_delay, coordination.CRITICAL_RESULT_NOTIFICATION_DELAY_SQL),
    (coordination.scanner_utilisation, coordination.SCANNER_UTILISATION_SQL),
    (coordination.imaging_reconciliation, coordination.IMAGING_RECONCILIATION_SQL),
    (coordination.prior_study_prefetch, coordination.PRIOR_STUDY_PREFETCH_SQL),
    (coordination.missed_follow_up_imaging, coordination.MISSED_FOLLOW_UP_IMAGING_SQL),
    (incremental.incremental_timeline_upsert, timeline.TIMELINE_SQL),
    (streaming.timeline_stream_upsert, timeline.TIMELINE_SQL),
    (streaming.reports_stream_turnaround, streaming.REPORTS_STREAM_TURNAROUND_SQL),
    (streaming.audit_stream_latest_status, runs.RUN_AUDIT_LOG_SQL),
    (capacity.scanner_busy_periods, capacity.SCANNER_BUSY_PERIODS_SQL),
    (capacity.open_order_peaks, capacity.OPEN_ORDER_PEAKS_SQL),
    (capacity.time_to_report_curve, capacity.TIME_TO_REPORT_CURVE_SQL),
    (capacity.order_event_log, capacity.ORDER_EVENT_LOG_SQL),
    (pathways.imaging_pathways, pathways.IMAGING_PATHWAYS_SQL),
    (tracking.critical_result_alerts, tracking.CRITICAL_RESULT_ALERTS_SQL),
    (tracking.live_order_tracking, tracking.LIVE_ORDER_TRACKING_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", JOBS, ids=[j.__name__ for j, _ in JOBS])
def test_job_matches_reference_sql(spark, data_root, workdir, scale, job, sql):
    source = os.path.join(data_root, scale)
    kwargs = {"output_dir": f"{workdir}/out"} if "output_dir" in job.__code__.co_varnames else {}
    df = job(spark, source, **kwargs)
    columns = df.columns
    problem = diff(spark_rows(df, columns), duckdb_rows(source, sql, columns))
    assert not problem, problem
