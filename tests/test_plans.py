"""Plan shape and invariants: what the optimizer must keep doing as data grows."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from radlens.operators import filters, pairs
from radlens.operators.sequences import days_since_previous
from radlens.operators.typed import type_studies
from radlens.plans import timeline, turnaround
from radlens.sources.readers import read_table, read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_timeline_plan_has_no_python_and_no_window(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    studies, patients = read_tables(spark, source, "studies", "patients")
    plan = _plan(timeline.build_timeline(studies, patients, 80))
    assert "Window" not in plan and "EvalPython" not in plan
    assert "GreaterThanOrEqual(quality_score,80)" in plan          # pushed into the scan
    assert "report_xml" not in plan                                 # pruned


def test_summary_plan_has_no_python_and_aggregates_before_lookups(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    tables = read_tables(spark, source, "reports", "exam_orders", "physicians", "locations")
    df = turnaround.summary_at(*tables, datetime(2025, 12, 24), 7)
    plan = _plan(df)
    assert "Window" not in plan and "EvalPython" not in plan
    assert "GreaterThanOrEqual(report_datetime,2025-12-17T00:00)" in plan
    assert "report_text" not in plan
    optimized = df._jdf.queryExecution().optimizedPlan().toString()
    # the name lookups sit above the aggregate, so they join aggregated rows
    assert optimized.index("Join LeftOuter") < optimized.index("Aggregate")


def test_results_do_not_depend_on_partitioning(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    studies, patients = read_tables(spark, source, "studies", "patients")
    a = timeline.build_timeline(studies.repartition(3), patients, 0).collect()
    b = timeline.build_timeline(studies.repartition(7, "modality"), patients.repartition(5), 0).collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)


def test_gaps_sum_to_the_dated_span(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    studies = type_studies(read_table(spark, source, "studies").select("study_id", "patient_id", "study_date"))
    gaps = days_since_previous(studies)
    per_patient = gaps.groupBy("patient_id").agg(
        F.sum("days_since_last").alias("total"),
        F.datediff(F.max("study_date"), F.min("study_date")).alias("span"))
    bad = per_patient.where(F.coalesce("total", F.lit(0)) != F.coalesce("span", F.lit(0))).count()
    assert bad == 0


def test_summary_counts_add_up_to_clean_pairs(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    reports, orders, physicians, locations = read_tables(
        spark, source, "reports", "exam_orders", "physicians", "locations")
    as_of = datetime(2025, 12, 24)
    recent = filters.lookback_filter(reports, as_of, 7)
    clean = pairs.clean_rows(pairs.join_reports_orders(recent, orders)).count()
    unique_physicians = physicians.dropDuplicates(["physician_id"])
    summary = turnaround.build_turnaround_summary(recent, orders, unique_physicians, locations)
    assert summary.agg(F.sum("total_studies")).first()[0] == clean
