"""Loading and landing: violation counts, strict loads, quarantine and archive reruns."""

import glob
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from radlens.plans import ingest
from radlens.sinks.slices import current_rows
from radlens.sources.schemas import REPORTS

from tests.conftest import write_tables

T = datetime


def test_load_studies_observes_violations_and_strict_mode_fails(spark, workdir):
    studies = [("s1", 1, "CT", "2025-01-01", 90, "<R/>"), ("s2", 1, None, " 2025-01-02 ", None, None),
               ("s3", 2, "MR", "2025-02-30", 50, "<R/>"), ("s4", 2, "MR", "", 50, "<R/>")]
    src = write_tables(spark, workdir, {"studies": studies})
    typed, observation = ingest.load_studies_checked(spark, src)
    rows = {r.study_id: r.study_date for r in typed.collect()}
    assert rows == {"s1": datetime(2025, 1, 1).date(), "s2": datetime(2025, 1, 2).date(), "s3": None, "s4": None}
    counts = observation.get
    assert counts["rows"] == 4 and counts["null_modality"] == 1 and counts["null_quality_score"] == 1
    assert counts["null_report_xml"] == 1 and counts["invalid_study_date"] == 2
    with pytest.raises(ingest.SchemaViolationError):
        ingest.load_studies(spark, src, strict=True)
    assert ingest.load_studies(spark, src, violations_path=f"{workdir}/violations").count() == 4
    written = {r.violation: (r.table_name, r.rows_violating, r.row_count) for r in spark.read.parquet(f"{workdir}/violations").collect()}
    assert written["invalid_study_date"] == ("studies", 2, 4) and written["null_patient_id"] == ("studies", 0, 4)


def test_quarantine_rerun_adds_no_rows(spark, workdir):
    reports = [(1, 10, T(2025, 1, 1), True, "a"), (2, 11, None, False, "b"), (3, None, T(2025, 1, 1), None, None),
               (4, 12, T(2025, 1, 2), False, ""), (4, 12, T(2025, 1, 2), False, "")]
    src = write_tables(spark, f"{workdir}/src", {"reports": reports})
    out = f"{workdir}/out"
    for _ in range(2):
        quarantine = ingest.reports_ingest_quarantine(spark, src, output_dir=out)
    got = {r.report_id: r.reason for r in quarantine.collect()}
    assert got == {2: "null report_datetime", 3: "null order_id"}
    clean = current_rows(spark, f"{out}/reports", REPORTS, ingest.INGEST_BATCH)
    assert sorted(r.report_id for r in clean.collect()) == [1, 4, 4]
    # the feed is mended: nothing stays in quarantine, and the earlier result is still readable
    write_tables(spark, f"{workdir}/src", {"reports": [(2, 11, T(2025, 1, 1), False, "b")]})
    assert ingest.reports_ingest_quarantine(spark, src, output_dir=out).count() == 0
    assert current_rows(spark, f"{out}/reports", REPORTS, ingest.INGEST_BATCH).count() == 1
    assert quarantine.count() == 2


def test_partitioned_archive_is_the_same_after_two_runs(spark, workdir):
    studies = [("s1", 1, "CT", "2025-01-01", 90, None), ("s2", 1, "CT", "2025-01-31", 90, None),
               ("s3", 1, "CT", "bad", 90, None), ("s3", 1, "CT", "bad", 90, None)]
    src = write_tables(spark, f"{workdir}/src", {"studies": studies})
    out = f"{workdir}/out"
    first = sorted(map(tuple, ingest.partitioned_study_archive(spark, src, output_dir=out).collect()), key=str)
    second = sorted(map(tuple, ingest.partitioned_study_archive(spark, src, output_dir=out).collect()), key=str)
    assert first == second and len(first) == 4
    assert {r[-1] for r in first} == {"2025-01", None}
    assert len(glob.glob(f"{out}/rows/run=*/study_month=2025-01")) == 2
    write_tables(spark, src, {"studies": [("s4", 1, "CT", "2025-02-01", 90, None)]})
    latest = ingest.partitioned_study_archive(spark, src, output_dir=out).collect()
    assert [(r.study_id, r.study_month) for r in latest] == [("s4", "2025-02")]  # January left the feed


def test_integrity_report_has_a_row_for_every_relation_of_empty_tables(spark, workdir):
    report = ingest.referential_integrity_report(spark, write_tables(spark, workdir, {})).collect()
    assert len({r.relation for r in report}) == len(report) == 5
    assert {tuple(r)[1:] for r in report} == {(0, 0, 0, 0)}


def test_null_scorecard_and_typed_tables_on_odd_rows(spark, data_root):
    source = os.path.join(data_root, "odd")
    card = ingest.null_violation_scorecard(spark, source)
    assert card.count() == 31
    assert card.where((F.col("null_fraction") < 0) | (F.col("null_fraction") > 1)).count() == 0
    typed = {(r.table_name, r.column_name): r.null_count for r in ingest.load_typed_tables(spark, source).collect()}
    assert len(typed) == 14 and typed[("exam_orders", "order_id")] == 0
