from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from radlens.operators import filters, pairs
from radlens.operators.filters import NoRecentReportsError
from radlens.plans import turnaround as jobs
from radlens.sources.schemas import EXAM_ORDERS, LOCATIONS, PHYSICIANS, REPORTS

from tests.conftest import write_tables

T = datetime

ORDERS = [
    (11, 501, "CT", T(2025, 5, 19, 7, 15), 31, 71), (12, 502, "MR", T(2025, 5, 20, 8), 32, 72),
    (13, 503, "X-RAY", T(2025, 5, 21, 9, 45), 31, 71), (14, 504, "US", T(2025, 5, 22, 6, 30), 33, 73),
    (15, 501, "CT", T(2025, 5, 22, 22), 31, 71), (16, 505, "XRAY", T(2025, 5, 14, 12), 32, 73),
    (17, 506, "MRI", None, 31, 72),
]
REPORTS_ROWS = [
    (901, 11, T(2025, 5, 19, 9, 15), True, "bleed"), (902, 12, T(2025, 5, 20, 8, 45), False, "stable"),
    (903, 13, T(2025, 5, 21, 10), False, "clear"), (904, 14, T(2025, 5, 23, 6, 30), True, "torsion"),
    (905, 15, T(2025, 5, 23, 1), False, "no change"), (906, 16, T(2025, 5, 15, 12), True, "pneumothorax"),
]
PHYS = [(71, "Dr. Ames"), (72, "Dr. Boyd"), (73, "Dr. Cole")]
LOCS = [(31, "North"), (32, "South"), (33, "East")]

EXPECTED_7 = {
    ("CT", "North", "Dr. Ames", 2, 2.5, 1), ("MRI", "South", "Dr. Boyd", 1, 0.75, 0),
    ("XRAY", "North", "Dr. Ames", 1, 0.25, 0), ("US", "East", "Dr. Cole", 1, 24.0, 1),
}


def _tables(spark, reports=REPORTS_ROWS, orders=ORDERS, phys=PHYS, locs=LOCS):
    return (spark.createDataFrame(reports, REPORTS), spark.createDataFrame(orders, EXAM_ORDERS),
            spark.createDataFrame(phys, PHYSICIANS), spark.createDataFrame(locs, LOCATIONS))


def _summary(spark, as_of, days_back, **kw):
    return {tuple(r) for r in jobs.summary_at(*_tables(spark, **kw), as_of, days_back).collect()}


def test_summary_golden(spark):
    assert _summary(spark, T(2025, 5, 24), 7) == EXPECTED_7
    assert _summary(spark, T(2025, 5, 24), 10) == EXPECTED_7 | {("XRAY", "South", "Dr. Cole", 1, 24.0, 1)}


def test_lookback_bounds_are_inclusive(spark):
    as_of = T(2025, 5, 24)
    rows = [(1, 1, T(2025, 5, 17), True, ""), (2, 1, as_of, True, ""),
            (3, 1, T(2025, 5, 16, 23, 59, 59, 999999), True, ""), (4, 1, T(2025, 5, 24, 0, 0, 0, 1), True, ""),
            (5, 1, None, True, "")]
    kept = filters.lookback_filter(spark.createDataFrame(rows, REPORTS), as_of, 7)
    assert sorted(r.report_id for r in kept.collect()) == [1, 2]


def test_lookback_is_pushed_into_the_scan(spark, workdir):
    src = write_tables(spark, workdir, {"reports": REPORTS_ROWS})
    plan = jobs.lookback_filter(spark, src, T(2025, 5, 24), 7)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(report_datetime), GreaterThanOrEqual(report_datetime" in plan


def test_require_rows_fails_on_an_empty_window(spark):
    reports = spark.createDataFrame(REPORTS_ROWS, REPORTS)
    with pytest.raises(NoRecentReportsError):
        filters.require_rows(filters.lookback_filter(reports, T(2025, 6, 1), 7))


def test_quality_labels_first_rule_wins(spark):
    reports = spark.createDataFrame([(1, 17, T(2025, 5, 23), True, "x"), (2, 17, None, True, "x"),
                                     (3, 11, None, False, "x")], REPORTS)
    labelled = pairs.quality_issue_labels(pairs.join_reports_orders(reports, spark.createDataFrame(ORDERS, EXAM_ORDERS)))
    got = {r.report_id: r.data_quality_issue for r in labelled.collect()}
    assert got == {1: "Missing Order Time", 2: "Missing Report Time", 3: "Missing Report Time"}
    assert pairs.clean_rows(labelled).count() == 0


def test_summary_edge_rules(spark):
    as_of = T(2025, 5, 24)
    orders = [(1, 1, "X-RAY", T(2025, 5, 23, 12), 1, 900), (2, 1, "ct", T(2025, 5, 23, 12), 1, 901),
              (3, 1, " CT", T(2025, 5, 23, 12), 1, 901), (4, 1, "PET", T(2025, 5, 23, 12), 1, 901),
              (5, 1, None, T(2025, 5, 23, 12), 1, 901), (6, 1, "CT", T(2025, 5, 23, 12), 31, 71)]
    reports = [(1, 1, T(2025, 5, 23, 11, 30), False, ""),  # before the order: -0.5 h counts
               (2, 2, T(2025, 5, 23, 13), True, ""), (3, 3, T(2025, 5, 23, 13), None, ""),
               (4, 4, T(2025, 5, 23, 13), False, ""), (5, 5, T(2025, 5, 23, 13), False, ""),
               (6, 6, T(2025, 5, 23, 13), True, ""), (7, 6, T(2025, 5, 23, 14), True, ""),  # addendum
               (8, 99, T(2025, 5, 23, 14), True, "")]  # no order
    got = _summary(spark, as_of, 7, reports=reports, orders=orders)
    assert got == {("XRAY", None, None, 1, -0.5, 0),
                   ("OTHER", None, None, 4, 1.0, 1),          # unknown ids give NULL names
                   ("CT", "North", "Dr. Ames", 2, 1.5, 2)}


def test_duplicate_dimension_keys_multiply_rows(spark):
    got = _summary(spark, T(2025, 5, 24), 7, phys=PHYS + [(71, "Dr. Ames bis")])
    assert sum(1 for r in got if r[2] in ("Dr. Ames", "Dr. Ames bis")) == 4


def test_audited_job_publishes_and_keeps_archive(spark, workdir):
    src = write_tables(spark, f"{workdir}/src", {"reports": REPORTS_ROWS, "exam_orders": ORDERS,
                                                 "physicians": PHYS, "locations": LOCS})
    out = f"{workdir}/out"
    first, rows = jobs.run_turnaround_summary(spark, src, out, T(2025, 5, 24), 7, job_id="run-1")
    assert {tuple(r) for r in rows.collect()} == EXPECTED_7
    # a retry of the same run replaces its own partition instead of duplicating it
    jobs.run_turnaround_summary(spark, src, out, T(2025, 5, 24), 7, job_id="run-1")
    current, archive = jobs.published_summaries(spark, out)
    assert current.count() == 4 and archive.count() == 0
    jobs.run_turnaround_summary(spark, src, out, T(2025, 5, 25), 10, job_id="run-2")
    current, archive = jobs.published_summaries(spark, out)
    assert set(r.job_id for r in current.collect()) == {"run-2"}
    assert set(r.job_id for r in archive.collect()) == {"run-1"}
    # a failing run is recorded as FAILED and leaves the current summary unchanged
    with pytest.raises(NoRecentReportsError):
        jobs.run_turnaround_summary(spark, src, out, T(2025, 7, 1), 7, job_id="run-3")
    current, _ = jobs.published_summaries(spark, out)
    assert set(r.job_id for r in current.collect()) == {"run-2"}
    events = spark.read.parquet(f"{out}/run_audit").where(F.col("job_id") == "run-3").collect()
    assert sorted(e.status for e in events) == ["FAILED", "STARTED"]
    assert "no signed reports" in [e for e in events if e.status == "FAILED"][0].error_message


def test_backfill_window_edges(spark):
    orders = [(1, 1, "CT", T(2025, 5, 1, 0, 0), 31, 71), (2, 1, "CT", T(2025, 5, 1, 0, 0), 31, 71)]
    reports = [(1, 1, T(2025, 5, 10, 0, 0, 0), False, ""),          # exactly midnight: 8 windows
               (2, 2, T(2025, 5, 10, 0, 0, 0, 1), True, "")]        # a microsecond later: 7 windows
    result = jobs.build_backfill(*_tables(spark, reports=reports, orders=orders),
                                 T(2025, 5, 1), T(2025, 5, 31), 7).collect()
    days = {}
    for r in result:
        days.setdefault(r.as_of.date().isoformat(), (r.total_studies, r.critical_findings))
    assert days["2025-05-10"] == (1, 0) and days["2025-05-11"] == (2, 1) and days["2025-05-17"] == (2, 1)
    assert min(days) == "2025-05-10" and max(days) == "2025-05-17" and len(days) == 8
    # the range bounds the days produced
    clipped = jobs.build_backfill(*_tables(spark, reports=reports, orders=orders),
                                  T(2025, 5, 12), T(2025, 5, 13), 7).collect()
    assert sorted({r.as_of.day for r in clipped}) == [12, 13]


def _source(spark, folder, reports):
    return write_tables(spark, folder, {"reports": reports, "exam_orders": ORDERS, "physicians": PHYS, "locations": LOCS})


def test_backfill_rerun_empties_days_without_reports(spark, workdir):
    src, out = _source(spark, f"{workdir}/src", REPORTS_ROWS), f"{workdir}/out"
    days = (T(2025, 5, 1), T(2025, 6, 30))
    first = jobs.backfill_daily_summaries(spark, src, *days, output_dir=out)
    before = first.count()
    _source(spark, src, REPORTS_ROWS[:1])
    second = jobs.backfill_daily_summaries(spark, src, *days, output_dir=out)
    fresh = jobs.backfill_daily_summaries(spark, src, *days, output_dir=f"{workdir}/fresh")
    assert sorted(map(str, second.collect())) == sorted(map(str, fresh.collect()))
    assert 0 < second.count() < before == first.count()


def test_a_day_is_published_once(spark, workdir):
    src = _source(spark, f"{workdir}/src", REPORTS_ROWS)
    as_of = max(r[2] for r in REPORTS_ROWS if r[2]) + timedelta(days=2)
    calls = [sorted(map(str, jobs.publish_with_archive(spark, src, as_of, output_dir=f"{workdir}/out").collect()))
             for _ in range(3)]
    assert calls[0] and calls[0] == calls[1] == calls[2]
