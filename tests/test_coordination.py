"""Links between studies and dictated reports, and the export without identities."""

import hashlib
from datetime import datetime

from radlens.plans import coordination

from tests.conftest import write_tables


def _xml(impression):
    return f"<Report><Title>CT</Title><Impression>{impression}</Impression></Report>"


def test_study_report_linkage_compares_impressions(spark, workdir):
    t = datetime(2025, 1, 1)
    src = write_tables(spark, workdir, {
        "studies": [("a", 1, "CT", "2025-01-01", 90, _xml("No  change.")), ("b", 1, "CT", "2025-01-01", 90, "broken"),
                    ("c", 1, "CT", "2025-01-01", 90, _xml("x"))],
        "acquisitions": [("a", 10, 1, t), ("a", 10, 1, t), ("a", 11, 1, t), ("b", 10, 1, t), ("c", None, 1, t)],
        "reports": [(1, 10, t, False, "FINDINGS: x\nImpression:\n no change. \n"), (2, 11, t, False, "none"),
                    (3, 11, t, False, "IMPRESSION:")]})
    got = {tuple(r) for r in coordination.study_report_linkage(spark, src).collect()}
    assert got == {("a", 10, 1, "No  change.", "no change.", True), ("a", 11, 2, "No  change.", None, None),
                   ("a", 11, 3, "No  change.", "", False), ("b", 10, 1, None, "no change.", None)}


def test_export_carries_no_identity(spark, workdir):
    # invented patients and impressions
    src = write_tables(spark, f"{workdir}/src", {
        "patients": [(1, " Ann Lee ", "1930-05-02", "F"), (1, "ANN LEE-ROSS", "1931-01-01", "F"),
                     (2, "Q\\E.*", "2025-06-01", "M"), (2, " ", None, "M")],
        "studies": [("a", 1, "CT", "2025-05-01", 90, _xml("ann lee-ross, Ann Lee seen 2025-04-01")),
                    ("b", 1, "CT", "2025-05-11", 90, None), ("c", 2, "MR", "2025-05-11", 90, _xml("q\\e.* and Q")),
                    ("d", 3, "MR", "bad", 90, _xml("Ann Lee"))]})
    rows = {r.study_key: r for r in coordination.deidentified_study_export(spark, src, "key").collect()}
    a, b, c, d = (rows[hashlib.sha256(f"key|{s}".encode()).hexdigest()] for s in "abcd")
    assert a.patient_key == b.patient_key == hashlib.sha256(b"key|1").hexdigest()
    assert a.impression == "[NAME], [NAME] seen [DATE]" and b.impression is None
    assert c.impression == "[NAME] and Q" and d.impression == "Ann Lee"
    assert (b.shifted_date - a.shifted_date).days == 10
    assert 1 <= (datetime(2025, 5, 1).date() - a.shifted_date).days <= 365
    assert (a.age_years, b.age_years, c.age_years, d.age_years, d.shifted_date) == (90, 90, None, None, None)
