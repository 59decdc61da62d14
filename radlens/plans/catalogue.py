"""Every job by name, for the command line."""

from __future__ import annotations

from radlens.plans import (capacity, coordination, identity, incremental, ingest, models, operations, pathways, runs, search, studies,
                           timeline, turnaround)
from radlens.streaming import jobs as streaming
from radlens.streaming import tracking

JOBS = {
    # the three department reports
    "patient_timeline": timeline.patient_timeline,
    "study_history": studies.study_history,
    "turnaround_summary": turnaround.turnaround_summary,
    "publish_with_archive": turnaround.publish_with_archive,
    "backfill_daily_summaries": turnaround.backfill_daily_summaries,
    "summary_diff_vs_previous": turnaround.summary_diff_vs_previous,
    "summary_rollup": turnaround.summary_rollup,
    # loading and landing
    "load_studies": ingest.load_studies,
    "load_patients": ingest.load_patients,
    "load_typed_tables": ingest.load_typed_tables,
    "cast_study_dates": ingest.cast_study_dates,
    "reports_ingest_quarantine": ingest.reports_ingest_quarantine,
    "orders_ingest_quarantine": ingest.orders_ingest_quarantine,
    "partitioned_study_archive": ingest.partitioned_study_archive,
    # data quality
    "null_violation_scorecard": ingest.null_violation_scorecard,
    "referential_integrity_report": ingest.referential_integrity_report,
    "orphan_reports": ingest.orphan_reports,
    "duplicate_patient_ids": ingest.duplicate_patient_ids,
    "dedup_reports": ingest.dedup_reports,
    "dedup_studies": ingest.dedup_studies,
    "modality_code_audit": ingest.modality_code_audit,
    "xml_parse_failures": studies.xml_parse_failures,
    "xml_tag_inventory": studies.xml_tag_inventory,
    # building blocks as jobs
    "quality_filter": timeline.quality_filter,
    "lookback_filter": turnaround.lookback_filter,
    "require_rows": turnaround.require_rows,
    "quality_issue_labels": turnaround.quality_issue_labels,
    "clean_rows": turnaround.clean_rows,
    "normalize_modality": turnaround.normalize_modality_codes,
    "join_patients": timeline.join_patients,
    "join_reports_orders": turnaround.join_reports_orders,
    "lookup_physician": turnaround.lookup_physician,
    "lookup_location": turnaround.lookup_location,
    "turnaround_hours": turnaround.turnaround_hours_per_pair,
    "latest_study_by_modality": timeline.latest_study_by_modality,
    "studies_per_patient": timeline.studies_per_patient,
    "study_volume": turnaround.study_volume,
    "mean_turnaround": turnaround.mean_turnaround,
    "critical_findings": turnaround.critical_findings,
    "days_since_last_study": studies.days_since_last_study,
    "extract_report_fields": studies.extract_report_fields,
    "extract_report_fields_exact": studies.extract_report_fields_exact,
    # operations
    "overdue_orders": operations.overdue_orders,
    "addendum_reports": operations.addendum_reports,
    "daily_turnaround_trend": operations.daily_turnaround_trend,
    "rolling_7day_turnaround": operations.rolling_7day_turnaround,
    "turnaround_sla_breach": operations.turnaround_sla_breach,
    "turnaround_by_order_hour": operations.turnaround_by_order_hour,
    "delayed_critical_results": operations.delayed_critical_results,
    "unflagged_critical_reports": operations.unflagged_critical_reports,
    "report_completion_funnel": operations.report_completion_funnel,
    "modality_mix_by_location": operations.modality_mix_by_location,
    "physician_critical_rate": operations.physician_critical_rate,
    "physician_turnaround_percentiles": operations.physician_turnaround_percentiles,
    "top_physicians_by_volume": operations.top_physicians_by_volume,
    "physician_hourly_workload": operations.physician_hourly_workload,
    "turnaround_histogram": operations.turnaround_histogram,
    "report_length_stats": operations.report_length_stats,
    "report_text_search": operations.report_text_search,
    "approx_turnaround_quantiles": operations.approx_turnaround_quantiles,
    "approx_distinct_patients": operations.approx_distinct_patients,
    "approx_frequent_patients": operations.approx_frequent_patients,
    # patients and studies
    "patient_age_at_study": studies.patient_age_at_study,
    "age_band_modality_counts": studies.age_band_modality_counts,
    "repeat_imaging_30d": studies.repeat_imaging_30d,
    "imaging_episodes": studies.imaging_episodes,
    "study_gap_stats": studies.study_gap_stats,
    "first_last_study": studies.first_last_study,
    "quality_score_histogram": studies.quality_score_histogram,
    "quality_outliers_by_modality": studies.quality_outliers_by_modality,
    "study_order_match": studies.study_order_match,
    "impression_keyword_flags": studies.impression_keyword_flags,
    "impression_term_counts": studies.impression_term_counts,
    "patient_identity_clusters": identity.patient_identity_clusters,
    # following studies through the department
    "critical_result_notification_delay": coordination.critical_result_notification_delay,
    "scanner_utilisation": coordination.scanner_utilisation,
    "study_report_linkage": coordination.study_report_linkage,
    "imaging_reconciliation": coordination.imaging_reconciliation,
    "prior_study_prefetch": coordination.prior_study_prefetch,
    "missed_follow_up_imaging": coordination.missed_follow_up_imaging,
    "deidentified_study_export": coordination.deidentified_study_export,
    # run log
    "run_audit_log": runs.run_audit_log,
    "run_duration_stats": runs.run_duration_stats,
    "stuck_runs": runs.stuck_runs,
    # incremental and streaming
    "incremental_timeline_upsert": incremental.incremental_timeline_upsert,
    "timeline_stream_upsert": streaming.timeline_stream_upsert,
    "reports_stream_turnaround": streaming.reports_stream_turnaround,
    "reports_stream_dedup": streaming.reports_stream_dedup,
    "audit_stream_latest_status": streaming.audit_stream_latest_status,
    # learned and sampled views
    "stratified_study_sample": models.stratified_study_sample,
    "near_duplicate_impressions": models.near_duplicate_impressions,
    "critical_finding_classifier": models.critical_finding_classifier,
    "turnaround_forecast": models.turnaround_forecast,
    "turnaround_forecast_backtest": models.turnaround_forecast_backtest,
    "patient_imaging_clusters": models.patient_imaging_clusters,
    "quality_anomaly_model": models.quality_anomaly_model,
    "impression_topic_model": models.impression_topic_model,
    # waiting times, alerts, search
    "critical_result_alerts": tracking.critical_result_alerts,
    "live_order_tracking": tracking.live_order_tracking,
    "scanner_busy_periods": capacity.scanner_busy_periods,
    "ranked_report_search": search.ranked_report_search,
    "misspelt_patients": identity.misspelt_patients,
    "open_order_peaks": capacity.open_order_peaks,
    "time_to_report_curve": capacity.time_to_report_curve,
    "imaging_pathways": pathways.imaging_pathways,
    "order_event_log": capacity.order_event_log,
}
