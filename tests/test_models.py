"""Jobs without reference SQL, checked against brute force, exact counts or held-out accuracy."""

import math
import os
import re
import xml.etree.ElementTree as ET
from collections import Counter
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from radlens.plans import identity, ingest, studies
from radlens.plans.identity import build_identity_clusters
from radlens.sources.schemas import PATIENTS


def _rows(source, table, columns):
    t = pq.read_table(f"{source}/{table}.parquet", columns=columns)
    return list(zip(*[t.column(c).to_pylist() for c in columns]))


def _brute_force_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_key = {}
    for pid, name, dob in rows:
        parent.setdefault(pid, pid)
    for pid, name, dob in rows:
        m = re.fullmatch(r"\s*(\d{4}-\d{2}-\d{2})\s*", dob or "", re.ASCII)
        if name is None or not m:
            continue
        try:
            d = date.fromisoformat(m.group(1))
        except ValueError:
            continue
        key = (" ".join(name.split()).lower(), d)
        other = first_of_key.setdefault(key, pid)
        a, b = find(pid), find(other)
        if a != b:
            parent[max(a, b)] = min(a, b)
    comp = {p: find(p) for p in parent}
    size = Counter(comp.values())
    return {p: (c, size[c]) for p, c in comp.items()}


def test_identity_clusters_link_transitively(spark):
    # made-up register rows for the test
    rows = [(5, "Ana  Lima", "1990-01-01", "F"), (3, " ana lima ", "1990-01-01 ", "Female"),
            (3, "Ana Lima-Souza", "1985-05-05", "F"), (9, "ANA LIMA-SOUZA", "1985-05-05", None),
            (7, "Ána Lima", "1990-01-01", "F"),      # accent differs: not linked
            (8, "Ana Lima", None, "F"),              # no birth date: not linked
            (10, "Bo Chen", "2000-02-30", "M"),      # invalid date: not linked
            (11, "Bo Chen", "2000-02-30", "M")]
    got = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in build_identity_clusters(spark.createDataFrame(rows, PATIENTS)).collect()}
    assert got == _brute_force_clusters([(p, n, d) for p, n, d, _ in rows])
    assert got[9] == (3, 3) and got[7] == (7, 1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    got = {r.patient_id: (r.cluster_id, r.cluster_size)
           for r in identity.patient_identity_clusters(spark, source).collect()}
    assert got == _brute_force_clusters(_rows(source, "patients", ["patient_id", "name", "dob"]))


def _strict(xml):
    try:
        root = ET.fromstring(xml)
    except Exception:
        return None
    return root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_xml_jobs_match_the_standard_parser(spark, data_root, scale):
    source = os.path.join(data_root, scale)
    rows = _rows(source, "studies", ["study_id", "modality", "report_xml"])
    parsed = [(sid, m, _strict(x) if x is not None else None) for sid, m, x in rows]
    exact = Counter((sid, None if r is None else r.findtext("Title"), None if r is None else r.findtext("Impression"))
                    for sid, _, r in parsed)
    assert Counter(map(tuple, studies.extract_report_fields_exact(spark, source).collect())) == exact

    inventory = Counter()
    docs = Counter()
    for _, _, r in parsed:
        if r is None:
            continue
        tags = Counter(c.tag for c in r if isinstance(c.tag, str))
        for tag, n in tags.items():
            inventory[(r.tag, tag)] += n
            docs[(r.tag, tag)] += 1
    got = {(x.root_tag, x.child_tag): (x.documents, x.occurrences) for x in studies.xml_tag_inventory(spark, source).collect()}
    assert got == {k: (docs[k], inventory[k]) for k in inventory}

    modality_rows = _rows(source, "studies", ["modality"])
    failures = {}
    for (modality,), (_, _, r) in zip(modality_rows, parsed):
        group = {"XR": "XRAY", "XRAY": "XRAY", "X-RAY": "XRAY", "CT": "CT", "MRI": "MRI", "MR": "MRI",
                 "US": "US", "ULTRASOUND": "US"}.get(modality, "OTHER")
        f = failures.setdefault(group, [0, 0, 0, 0])
        f[0] += 1
        if r is None:
            f[1] += 1
        else:
            tags = {c.tag for c in r}
            f[2] += "Title" not in tags
            f[3] += "Impression" not in tags
    got = {x.modality: [x.studies, x.unparseable, x.missing_title, x.missing_impression]
           for x in studies.xml_parse_failures(spark, source).collect()}
    assert got == failures

    words = Counter()
    presence = Counter()
    for _, _, r in parsed:
        text = None if r is None else r.findtext("Impression")
        if text is None:
            continue
        ws = re.findall(r"[^\W\d_]+", text.lower())
        words.update(ws)
        presence.update(set(ws))
    got = {x.word: (x.occurrences, x.studies) for x in studies.impression_term_counts(spark, source).collect()}
    assert got == {w: (words[w], presence[w]) for w in words}


def test_dedup_keeps_one_whole_input_row_per_key(spark, data_root):
    source = os.path.join(data_root, "odd")
    cols = ["report_id", "order_id", "report_datetime", "critical_finding_flag", "report_text"]
    inputs = set(_rows(source, "reports", cols))
    got = [tuple(r) for r in ingest.dedup_reports(spark, source).collect()]
    assert len(got) == len({r[0] for r in inputs}) == len({r[0] for r in got})
    assert all(r in inputs for r in got)


def test_keyword_flags_match_brute_force(spark, data_root):
    from radlens.functions.text import CRITICAL_TERMS

    source = os.path.join(data_root, "odd")
    expected = Counter()
    for sid, xml in _rows(source, "studies", ["study_id", "report_xml"]):
        root = _strict(xml) if xml is not None else None
        imp = None if root is None else root.findtext("Impression")
        flag = None if imp is None else any(t in imp.lower() for t in CRITICAL_TERMS)
        expected[(sid, imp, flag)] += 1
    got = Counter(map(tuple, studies.impression_keyword_flags(spark, source).collect()))
    assert got == expected
