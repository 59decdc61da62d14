"""Streaming and incremental jobs: restarts neither lose nor double count rows."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T

from radlens.plans.incremental import changed_batches, incremental_timeline_upsert
from radlens.plans.timeline import patient_timeline
from radlens.sources.readers import read_table
from radlens.sources.schemas import REPORTS, RUN_AUDIT
from radlens.sinks.slices import current_rows, replace_slices
from radlens.streaming import jobs
from radlens.streaming.changelog import current_view, read_changes, write_batch

from tests.conftest import write_tables

PATIENTS = [(1, "Patient A", "1980-05-10", "Male"), (2, "Patient B", "1992-11-22", "Female"),
            (2, "PATIENT B", "1992-11-22", "F")]  # registered twice


def _study_file(folder, name, rows):
    table = pa.table({
        "study_id": [r[0] for r in rows], "patient_id": pa.array([r[1] for r in rows], pa.int64()),
        "modality": [r[2] for r in rows], "study_date": [r[3] for r in rows],
        "quality_score": pa.array([r[4] for r in rows], pa.int32()), "report_xml": [None] * len(rows)})
    pq.write_table(table, f"{folder}/{name}")


def test_timeline_stream_resumes_without_double_counting(spark, workdir):
    src = write_tables(spark, f"{workdir}/src", {"patients": PATIENTS})
    _study_file(src, "studies-0001.parquet", [("a", 1, "CT", "2025-01-01", 90), ("b", 2, "MRI", "2025-02-01", 80)])
    _study_file(src, "studies-0002.parquet", [("c", 1, "CT", "2025-03-01", 90), ("c", 1, "CT", "2025-03-01", 90)])
    out = f"{workdir}/out"
    first = {(r.patient_id, r.name): r for r in
             jobs.timeline_stream_upsert(spark, src, output_dir=out, max_files_per_trigger=1).collect()}
    assert first[(1, "Patient A")].total_studies == 3 and first[(1, "Patient A")].last_ct == date(2025, 3, 1)
    assert first[(2, "Patient B")].total_studies == 1 and first[(2, "PATIENT B")].total_studies == 1
    # a file landing later is picked up by the next run; earlier files are not re-read
    _study_file(src, "studies-0003.parquet", [("d", 2, "XRAY", "2025-04-01", 70), ("e", 1, "XR", None, None)])
    second = {(r.patient_id, r.name): r for r in jobs.timeline_stream_upsert(spark, src, output_dir=out).collect()}
    assert second[(1, "Patient A")].total_studies == 3
    assert second[(2, "Patient B")].total_studies == 2 and second[(2, "Patient B")].last_xray == date(2025, 4, 1)
    assert len(second) == 3


def test_run_status_stream_ranks_terminal_events(spark, workdir):
    t = datetime
    events = [("j1", "x", t(2025, 1, 1), None, "STARTED", None),
              ("j1", "x", t(2025, 1, 1), t(2025, 1, 1, 1), "SUCCESS", None),
              ("j1", "x", t(2025, 1, 1), t(2025, 1, 1, 1), "FAILED", "boom"),   # tie: FAILED wins
              ("j2", "x", t(2025, 1, 2), None, "STARTED", None),
              ("j2", "x", t(2025, 1, 2), None, "STARTED", None),                 # logged twice
              ("j3", "y", t(2025, 1, 3), t(2025, 1, 3, 5), "FAILED", "late"),
              ("j3", "y", t(2025, 1, 3), t(2025, 1, 3, 6), "SUCCESS", None),
              ("j3", "y", t(2025, 1, 3), None, "FAILED", "no end")]              # NULL end is earliest
    src = write_tables(spark, f"{workdir}/src", {"run_audit": events})
    got = {r.job_id: (r.status, r.error_message) for r in
           jobs.audit_stream_latest_status(spark, src, output_dir=f"{workdir}/out").collect()}
    assert got == {"j1": ("FAILED", "boom"), "j2": ("STARTED", None), "j3": ("SUCCESS", None)}


def test_report_dedup_stream_keeps_every_id_once(spark, workdir):
    t = datetime
    rows = [(1, 10, t(2025, 1, 1), True, "a"), (1, 10, t(2025, 1, 1), True, "a"),
            (1, 10, t(2025, 1, 1), False, "a corrected"), (2, 11, None, None, None), (3, 12, t(2024, 1, 1), False, "")]
    src = write_tables(spark, f"{workdir}/src", {"reports": rows})
    out = f"{workdir}/out"
    first = jobs.reports_stream_dedup(spark, src, output_dir=out).collect()
    assert sorted(r.report_id for r in first) == [1, 2, 3]
    again = jobs.reports_stream_dedup(spark, src, output_dir=out).collect()
    assert sorted(r.report_id for r in again) == [1, 2, 3]


def test_incremental_upsert_resumes_and_is_idempotent(spark, workdir):
    studies = [("a", 1, "CT", "2025-01-05", 90, None), ("b", 1, "MRI", "2025-02-05", 90, None),
               ("c", 2, "CT", "2025-01-07", 50, None), ("d", 2, "XRAY", None, 50, None),
               ("e", 1, "CT", "2025-03-01", None, None), ("f", 1, "CT", "2025-03-02", 10, None)]
    src = write_tables(spark, f"{workdir}/src", {"studies": studies, "patients": PATIENTS})
    out = f"{workdir}/out"
    partial = {(r.patient_id, r.name): r.total_studies
               for r in incremental_timeline_upsert(spark, src, output_dir=out, max_batches=1).collect()}
    assert partial == {(1, "Patient A"): 1, (2, "Patient B"): 1, (2, "PATIENT B"): 1}
    full = {(r.patient_id, r.name): (r.last_ct, r.last_mri, r.last_xray, r.total_studies)
            for r in incremental_timeline_upsert(spark, src, output_dir=out).collect()}
    expected = {(1, "Patient A"): (date(2025, 3, 2), date(2025, 2, 5), None, 3),
                (2, "Patient B"): (date(2025, 1, 7), None, None, 2),
                (2, "PATIENT B"): (date(2025, 1, 7), None, None, 2)}
    assert full == expected
    again = {(r.patient_id, r.name): (r.last_ct, r.last_mri, r.last_xray, r.total_studies)
             for r in incremental_timeline_upsert(spark, src, output_dir=out).collect()}
    assert again == expected


def _report_file(folder, name, rows):
    table = pa.table({
        "report_id": pa.array([r[0] for r in rows], pa.int64()), "order_id": pa.array([r[1] for r in rows], pa.int64()),
        "report_datetime": pa.array([r[2] for r in rows], pa.timestamp("us")),
        "critical_finding_flag": [r[3] for r in rows], "report_text": [""] * len(rows)})
    pq.write_table(table, f"{folder}/{name}")


def test_turnaround_stream_counts_late_reports_in_their_day(spark, workdir):
    t = datetime
    orders = [(1, 1, "CT", t(2025, 3, 1, 8), 10, 100), (2, 1, "XR", t(2025, 3, 5, 8), 10, 100),
              (3, 1, "CT", t(2025, 3, 1, 9), 10, 100), (4, 1, "CT", None, 10, 100)]
    src = write_tables(spark, f"{workdir}/src", {"exam_orders": orders})
    _report_file(src, "reports-0001.parquet", [(1, 1, t(2025, 3, 1, 10), True), (2, 2, t(2025, 3, 20, 9), False),
                                               (9, 4, t(2025, 3, 1, 10), True)])      # NULL order time: left out
    out = f"{workdir}/out"
    jobs.reports_stream_turnaround(spark, src, output_dir=out, max_files_per_trigger=1)
    # signed 19 days after the latest report already seen: still within the 30-day allowance
    _report_file(src, "reports-0002.parquet", [(3, 3, t(2025, 3, 1, 12), False)])
    got = {(r.report_date, r.modality): (r.total_studies, r.avg_turnaround_hrs, r.critical_findings)
           for r in jobs.reports_stream_turnaround(spark, src, output_dir=out).collect()}
    assert got == {(date(2025, 3, 1), "CT"): (2, 2.5, 1), (date(2025, 3, 20), "XRAY"): (1, 360.0 + 1.0, 0)}


def test_run_status_stream_runs_continuously(spark, workdir):
    t = datetime
    src = write_tables(spark, f"{workdir}/src", {"run_audit": [("j1", "x", t(2025, 1, 1), None, "STARTED", None)]})
    out = f"{workdir}/out"
    query = jobs.start_run_status_stream(spark, src, out, trigger={"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        events = [("j1", "x", t(2025, 1, 1), t(2025, 1, 1, 2), "SUCCESS", None)]
        pq.write_table(spark.createDataFrame(events, "job_id string, job_name string, start_time timestamp_ntz, "
                                                    "end_time timestamp_ntz, status string, error_message string")
                       .toArrow(), f"{src}/run_audit-0002.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    got = {r.job_id: r.status for r in current_view(read_changes(spark, f"{out}/changes", RUN_AUDIT), ["job_id"]).collect()}
    assert got == {"j1": "SUCCESS"}


def test_incremental_upsert_follows_late_withdrawn_and_requalified_studies(spark, workdir):
    src, out = f"{workdir}/src", f"{workdir}/out"
    first = [("a", 1, "CT", "2025-01-05", 90, None), ("b", 1, "MRI", "2025-02-05", 40, None),
             ("c", 2, "CT", "2025-03-01", 90, None)]
    late = [*first, ("d", 2, "XRAY", "2025-01-20", 90, None)]
    withdrawn = late[:2]  # no study of March is left
    for studies in (first, late, withdrawn, first):
        write_tables(spark, src, {"studies": studies, "patients": PATIENTS})
        spark.catalog.clearCache()
        for min_quality in (0, 80):
            got = incremental_timeline_upsert(spark, src, output_dir=out, min_quality=min_quality).collect()
            assert sorted(map(str, got)) == sorted(map(str, patient_timeline(spark, src, min_quality).collect()))


def test_incremental_upsert_applies_only_changed_batches():
    assert changed_batches({"2025-02": "1:5", "2025-01": "2:7"}, {}) == {"2025-01": "2:7", "2025-02": "1:5"}
    assert changed_batches({"2025-01": "2:7"}, {"2025-01": "2:7", "2025-02": "1:5"}) == {"2025-02": "0"}
    assert changed_batches({"2025-01": "2:7"}, {"2025-01": "2:7", "2025-02": "0"}) == {}


def test_replayed_micro_batch_replaces_its_own_output(spark, workdir):
    path = f"{workdir}/changes"
    write = write_batch(path)
    batch = spark.createDataFrame([("j1", "SUCCESS")], "job_id string, status string")
    write(batch, 0)
    write(spark.createDataFrame([("j2", "STARTED")], "job_id string, status string"), 1)
    write(batch, 0)  # the same micro-batch delivered again after a failure
    rows = sorted((r.job_id, r.batch_id) for r in spark.read.parquet(path).collect())
    assert rows == [("j1", 0), ("j2", 1)]


def test_streams_read_tables_stored_as_folders(spark, workdir):
    rows = [(i % 5, 1, datetime(2025, 1, 1, 8, i), False, "text") for i in range(12)]
    folder = f"{workdir}/feed"
    spark.createDataFrame(rows, REPORTS).repartition(3).write.parquet(f"{folder}/reports.parquet")
    assert jobs.reports_stream_dedup(spark, folder).select("report_id").distinct().count() == 5


def test_replaced_runs_are_not_read_again(spark, workdir):
    schema = T.StructType([T.StructField("value", T.LongType())])
    path = f"{workdir}/table"
    assert current_rows(spark, path, schema, "day").count() == 0
    for run in range(4):
        rows = spark.createDataFrame([(run, "a"), (run, "b"), (run, None)], "value long, day string")
        replace_slices(rows if run < 3 else rows.limit(0), path, "day", {"a": None, "b": None, None: None} if run < 3 else {"b": None})
    current = current_rows(spark, path, schema, "day")
    assert sorted(map(str, current.collect())) == ["Row(value=2, day='a')", "Row(value=2, day=None)"]
    assert len({file.split("/run=")[1].split("/")[0] for file in current.inputFiles()}) == 1
