from datetime import date

import pytest

from radlens.operators.sequences import days_since_previous
from radlens.plans import studies as study_jobs
from radlens.plans import timeline as timeline_jobs
from radlens.plans.studies import build_study_history
from radlens.plans.timeline import build_timeline
from radlens.sources.schemas import PATIENTS, STUDIES

from tests.conftest import write_tables

SAMPLE_STUDIES = [
    ("a1", 7, "CT", "2024-03-05", 70, "Sinus CT", "Mucosal thickening."),
    ("a2", 7, "CT", "2024-06-11", 88, "Sinus CT", "Resolved."),
    ("a3", 7, "MRI", "2024-05-02", 97, "Knee MRI", "Meniscal tear."),
    ("b1", 8, "XRAY", "2024-01-09", 91, "Wrist film", "Healing fracture."),
    ("b2", 8, "CT", "2024-02-20", 64, "Wrist CT", "Motion artefact."),
    ("c1", 9, "XRAY", "2024-08-30", 85, "Hip film", "Mild narrowing."),
    ("c2", 9, "MRI", "2024-07-01", 93, "Hip MRI", "Small effusion."),
]
SAMPLE_PATIENTS = [(7, "Ines Ortega", "1969-08-14", "Female"), (8, "Tomas Lind", "2001-02-03", "Male"),
                   (9, "Wei Park", "1988-12-30", "Female")]


def _studies(spark, rows=SAMPLE_STUDIES):
    return spark.createDataFrame(
        [(sid, pid, m, d, q, f"<Report><Title>{t}</Title><Impression>{i}</Impression></Report>")
         for sid, pid, m, d, q, t, i in rows], STUDIES)


def _d(s):
    return date.fromisoformat(s) if s else None


@pytest.mark.parametrize("min_quality,expected", [
    (0, {(7, "2024-06-11", "2024-05-02", None, 3), (8, "2024-02-20", None, "2024-01-09", 2),
         (9, None, "2024-07-01", "2024-08-30", 2)}),
    (86, {(7, "2024-06-11", "2024-05-02", None, 2), (8, None, None, "2024-01-09", 1), (9, None, "2024-07-01", None, 1)}),
    (92, {(7, None, "2024-05-02", None, 1), (9, None, "2024-07-01", None, 1)}),
    (98, set()),
])
def test_timeline_golden(spark, min_quality, expected):
    patients = spark.createDataFrame(SAMPLE_PATIENTS, PATIENTS)
    rows = build_timeline(_studies(spark), patients, min_quality).collect()
    got = {(r.patient_id, r.last_ct, r.last_mri, r.last_xray, r.total_studies) for r in rows}
    assert got == {(p, _d(a), _d(b), _d(c), n) for p, a, b, c, n in expected}
    assert all(r.name in {p[1] for p in SAMPLE_PATIENTS} and isinstance(r.dob, date) for r in rows)


def test_timeline_odd_rows(spark):
    odd = SAMPLE_STUDIES[1:3] + [
        ("x1", 4, "XR", "2025-01-01", 99, "t", "i"),        # only a non-exact code
        ("x2", 7, "CT", " 2025-03-01 ", 99, "t", "i"),      # padded date still counts
        ("x3", 7, "CT", "2025-02-30", 99, "t", "i"),        # invalid date counts in total only
        ("x4", 7, "ct", "2026-01-01", 99, "t", "i"),        # lower case is not CT
        ("x5", 5, "CT", "2025-01-01", 99, "t", "i"),        # unknown patient
        ("x6", 7, "CT", "2025-01-01", None, "t", "i"),      # NULL score never qualifies
    ]
    patients = spark.createDataFrame(SAMPLE_PATIENTS + [(4, "Ana Ruiz", "bad", None),
                                                       (7, "INES ORTEGA", "1969-08-14", "Unknown")], PATIENTS)
    rows = build_timeline(_studies(spark, odd), patients, 0).collect()
    by = {(r.patient_id, r.name): r for r in rows}
    assert set(by) == {(7, "Ines Ortega"), (7, "INES ORTEGA"), (4, "Ana Ruiz")}
    a = by[(7, "Ines Ortega")]
    assert (a.last_ct, a.last_mri, a.last_xray, a.total_studies) == (date(2025, 3, 1), date(2024, 5, 2), None, 5)
    d = by[(4, "Ana Ruiz")]
    assert (d.last_ct, d.last_mri, d.last_xray, d.total_studies, d.dob) == (None, None, None, 1, None)


def _brute_force_gaps(rows):
    """Per patient, order by (date NULLS FIRST, study_id) and difference consecutive dates."""
    out = {}
    by_patient = {}
    for i, (sid, pid, d) in enumerate(rows):
        by_patient.setdefault(pid, []).append((d is not None, d or date.min, sid, i))
    for pid, items in by_patient.items():
        items.sort()
        prev = None
        for n, (has, d, sid, i) in enumerate(items):
            cur = d if has else None
            out[i] = None if n == 0 or cur is None or prev is None else (cur - prev).days
            prev = cur
    return out


def test_days_since_previous_matches_brute_force(spark):
    import random
    rng = random.Random(7)
    rows = []
    for i in range(400):
        pid = 0 if rng.random() < 0.4 else rng.randint(1, 15)  # patient 0 is hot
        d = None if rng.random() < 0.08 else date(2025, 1, 1).fromordinal(date(2025, 1, 1).toordinal() + rng.randint(0, 40))
        sid = f"s{rng.randint(0, 120):03d}"
        rows.append((sid, pid, d))
    rows += [rows[3], rows[3], rows[10]]  # exact repeats
    df = spark.createDataFrame(rows, "study_id string, patient_id long, study_date date")
    got = days_since_previous(df).collect()
    expected = _brute_force_gaps(rows)
    assert sorted(((r.study_id, r.patient_id, r.study_date, r.days_since_last) for r in got),
                  key=str) == sorted(((s, p, d, expected[i]) for i, (s, p, d) in enumerate(rows)), key=str)


def test_same_day_tie_break_and_gap_sum(spark):
    df = spark.createDataFrame([("b", 1, date(2025, 1, 1)), ("a", 1, date(2025, 1, 1)),
                                ("c", 1, date(2025, 1, 31))], "study_id string, patient_id long, study_date date")
    got = {r.study_id: r.days_since_last for r in days_since_previous(df).collect()}
    assert got == {"a": None, "b": 0, "c": 30}


def test_study_history_golden(spark):
    hist = {r.study_id: r for r in build_study_history(_studies(spark), 0).collect()}
    assert {k: v.days_since_last for k, v in hist.items()} == {
        "a1": None, "a3": 58, "a2": 40, "b1": None, "b2": 42, "c2": None, "c1": 60}
    assert hist["b2"].report_title == "Wrist CT" and hist["b2"].impression.startswith("Motion")
    # the quality filter runs first: a1 (70) is dropped at 80, so a3 becomes the first
    hist80 = {r.study_id: r.days_since_last for r in build_study_history(_studies(spark), 80).collect()}
    assert hist80["a3"] is None and hist80["a2"] == 40


def test_jobs_over_written_tables(spark, workdir):
    src = write_tables(spark, f"{workdir}/src", {
        "studies": _studies(spark).collect(), "patients": SAMPLE_PATIENTS})
    timeline = timeline_jobs.patient_timeline(spark, src, 90, output_dir=f"{workdir}/timeline")
    assert timeline.count() == 3
    assert timeline.columns == timeline_jobs.TIMELINE_COLUMNS
    history = study_jobs.study_history(spark, src, 0, output_dir=f"{workdir}/history")
    assert history.count() == 7
    assert history.columns == study_jobs.HISTORY_COLUMNS


def test_results_of_other_thresholds_stay_readable(spark, workdir):
    rows = [tuple(r) for r in _studies(spark).collect()]
    src = write_tables(spark, f"{workdir}/src", {"studies": rows, "patients": SAMPLE_PATIENTS})
    every, good = (timeline_jobs.patient_timeline(spark, src, min_quality=q) for q in (0, 92))
    assert (every.count(), good.count()) == (3, 2)
    every, good = (study_jobs.study_history(spark, src, min_quality=q) for q in (0, 92))
    assert (every.count(), good.count()) == (7, 2)
