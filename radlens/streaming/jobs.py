"""Streaming versions of the timeline, turnaround, report dedup and run status jobs.

Each job reads its table's files from ``source_dir`` as a stream, keeps
progress and state in ``<output_dir>/checkpoint`` and writes a change log at
``<output_dir>/changes``.

* ``start_<job>(spark, source_dir, output_dir, trigger=...)`` starts the query
  and returns the ``StreamingQuery``; pass ``{"processingTime": "1 minute"}``
  to keep it running.
* ``<job>(spark, source_dir, ...)`` runs it with the ``availableNow`` trigger
  (process what has arrived, then stop) and returns the current table; a later
  call resumes from the checkpoint without reading any file twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from radlens.functions.dates import wall_clock_to_instant
from radlens.operators import aggregates, pairs
from radlens.operators.typed import type_patients, type_studies
from radlens.plans.sql_fragments import clean_pairs
from radlens.plans.timeline import TIMELINE_COLUMNS
from radlens.session import job_folder
from radlens.sinks.audit import latest_run_status
from radlens.sources.readers import read_stream, read_table
from radlens.sources.schemas import REPORTS, RUN_AUDIT
from radlens.streaming.changelog import current_view, read_changes, run_to_completion, write_batch


AVAILABLE_NOW = {"availableNow": True}


def _start(stream: DataFrame, output_dir: str, mode: str, name: str, writer,
           trigger: dict | None = None) -> StreamingQuery:
    return (stream.writeStream.queryName(name).outputMode(mode)
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .foreachBatch(writer).trigger(**(trigger or AVAILABLE_NOW)).start())


TIMELINE_SCHEMA = T.StructType([
    T.StructField("patient_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("dob", T.DateType()), T.StructField("gender", T.StringType()),
    T.StructField("last_ct", T.DateType()), T.StructField("last_mri", T.DateType()),
    T.StructField("last_xray", T.DateType()), T.StructField("total_studies", T.LongType()),
])


def start_timeline_stream(spark: SparkSession, source_dir: str, output_dir: str, min_quality: int = 0,
                          max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming timeline.

    A streaming aggregate per patient (state: one row per patient) emits the
    patients changed by each micro-batch (update mode); those rows are joined
    with the static patient register and upserted through the change log.
    """
    out = output_dir
    patients = type_patients(read_table(spark, source_dir, "patients"))
    studies = read_stream(spark, source_dir, "studies", max_files_per_trigger)
    qualifying = type_studies(studies.select("patient_id", "modality", "study_date", "quality_score")
                              .where(F.col("quality_score") >= F.lit(min_quality)))
    per_patient = aggregates.latest_by_modality(qualifying)
    write = write_batch(f"{out}/changes")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        write(batch.join(patients, "patient_id", "inner").select(*TIMELINE_COLUMNS), batch_id)

    return _start(per_patient, out, "update", "timeline_stream_upsert", upsert, trigger)


def current_timeline(spark: SparkSession, output_dir: str) -> DataFrame:
    """The timeline as of the last completed micro-batch."""
    return current_view(read_changes(spark, f"{output_dir}/changes", TIMELINE_SCHEMA), ["patient_id"])


def timeline_stream_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                           min_quality: int = 0, max_files_per_trigger: int | None = None) -> DataFrame:
    """Patient timeline maintained from the study stream: process what has arrived, return the table."""
    out = output_dir or job_folder(spark, "timeline_stream_upsert", source_dir, min_quality=min_quality)
    run_to_completion(start_timeline_stream(spark, source_dir, out, min_quality, max_files_per_trigger))
    return current_timeline(spark, out)


DAILY_TURNAROUND_STATE = T.StructType([
    T.StructField("day_start", T.TimestampType()), T.StructField("modality", T.StringType()),
    T.StructField("location_id", T.LongType()), T.StructField("total_studies", T.LongType()),
    T.StructField("minutes", T.LongType()), T.StructField("critical_findings", T.LongType()),
])


def start_turnaround_stream(spark: SparkSession, source_dir: str, output_dir: str, late_days: int = 30,
                            max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start the streaming daily turnaround.

    Reports join the static orders table per micro-batch. Event time is the
    report's wall-clock time; a watermark of ``late_days`` keeps each day's
    state open for late reports and then evicts it, so state stays bounded.
    """
    out = output_dir
    orders = read_table(spark, source_dir, "exam_orders")
    reports = read_stream(spark, source_dir, "reports", max_files_per_trigger)
    measured = (pairs.measured_pairs(reports, orders)
                .withColumn("event_time", wall_clock_to_instant("report_datetime"))
                .withWatermark("event_time", f"{late_days} days"))
    daily = measured.groupBy(F.window("event_time", "1 day").alias("day"), "modality", "location_id").agg(
        F.count(F.lit(1)).alias("total_studies"), F.sum("turnaround_minutes").alias("minutes"),
        F.count_if(F.col("critical_finding_flag")).alias("critical_findings"))
    state = daily.select(F.col("day.start").alias("day_start"), "modality", "location_id",
                         "total_studies", "minutes", "critical_findings")
    return _start(state, out, "update", "reports_stream_turnaround", write_batch(f"{out}/changes"), trigger)


def current_daily_turnaround(spark: SparkSession, output_dir: str) -> DataFrame:
    """Daily turnaround as of the last completed micro-batch."""
    current = current_view(read_changes(spark, f"{output_dir}/changes", DAILY_TURNAROUND_STATE),
                           ["day_start", "modality", "location_id"])
    day = F.date_from_unix_date((F.unix_micros("day_start") / F.lit(86_400_000_000)).cast("int"))
    return current.select(day.alias("report_date"), "modality", "location_id", "total_studies",
                          (F.col("minutes") / (F.col("total_studies") * F.lit(60.0))).alias("avg_turnaround_hrs"),
                          "critical_findings")


def reports_stream_turnaround(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                              late_days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Daily turnaround per modality and site from the report stream: process what has arrived, return it."""
    out = output_dir or job_folder(spark, "reports_stream_turnaround", source_dir)
    run_to_completion(start_turnaround_stream(spark, source_dir, out, late_days, max_files_per_trigger))
    return current_daily_turnaround(spark, out)


def start_report_dedup_stream(spark: SparkSession, source_dir: str, output_dir: str,
                              max_files_per_trigger: int | None = None,
                              trigger: dict | None = None) -> StreamingQuery:
    """Start delivering each report number once; seen ids live in checkpointed state."""
    reports = read_stream(spark, source_dir, "reports", max_files_per_trigger)
    return _start(reports.dropDuplicates(["report_id"]), output_dir, "append", "reports_stream_dedup",
                  write_batch(f"{output_dir}/changes"), trigger)


def reports_stream_dedup(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Each report number delivered once: process what has arrived, return every delivered report."""
    out = output_dir or job_folder(spark, "reports_stream_dedup", source_dir)
    run_to_completion(start_report_dedup_stream(spark, source_dir, out, max_files_per_trigger))
    return read_changes(spark, f"{out}/changes", REPORTS).drop("batch_id")


def start_run_status_stream(spark: SparkSession, source_dir: str, output_dir: str,
                            max_files_per_trigger: int | None = None,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start maintaining the latest status of every run (state: one row per run)."""
    events = read_stream(spark, source_dir, "run_audit", max_files_per_trigger)
    return _start(latest_run_status(events), output_dir, "update", "audit_stream_latest_status",
                  write_batch(f"{output_dir}/changes"), trigger)


def audit_stream_latest_status(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                               max_files_per_trigger: int | None = None) -> DataFrame:
    """Latest status of every run from the run log stream: process what has arrived, return the table."""
    out = output_dir or job_folder(spark, "audit_stream_latest_status", source_dir)
    run_to_completion(start_run_status_stream(spark, source_dir, out, max_files_per_trigger))
    return current_view(read_changes(spark, f"{out}/changes", RUN_AUDIT), ["job_id"])


# ---------------------------------------------------------------- reference SQL (DuckDB)

REPORTS_STREAM_TURNAROUND_SQL = f"""
SELECT CAST(report_datetime AS DATE) AS report_date, modality, location_id,
       CAST(count(*) AS BIGINT) AS total_studies, sum(minutes) / (60.0 * count(*)) AS avg_turnaround_hrs,
       CAST(count(*) FILTER (WHERE critical_finding_flag) AS BIGINT) AS critical_findings
FROM ({clean_pairs()}) GROUP BY ALL
"""
