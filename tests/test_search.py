"""Ranked search and misspelt patients against plain Python."""

import math
import random
import re
from datetime import datetime

import pyarrow.parquet as pq

from radlens.plans import identity, search
from radlens.sources.schemas import SCHEMAS

from tests.conftest import write_tables


def plain_ranking(rows, query, k):
    texts = sorted({(i, t) for i, t in rows if t is not None})
    split = {d: [w.lower() for w in re.findall(r"[^\W\d_]+", d[1])] for d in texts}
    mean = sum(map(len, split.values())) / max(1, len(texts))
    scores = {d: 0.0 for d in texts}
    for word in {w.lower() for w in re.findall(r"[^\W\d_]+", query)}:
        n = sum(word in own for own in split.values())
        for d, own in split.items():
            f = own.count(word)
            scores[d] += math.log(1 + (len(texts) - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 0.3 + 0.9 * len(own) / mean)
    best = sorted((d for d in texts if scores[d] > 0), key=lambda d: (-round(scores[d], 9), *d))[:k]
    return [(i + 1, d[0], round(scores[d], 9), d[1]) for i, d in enumerate(best)]


def test_search_ranks_as_a_full_scan_and_reuses_its_index(spark, workdir, monkeypatch):
    # invented reports with repeated rows, ties, corrections and empty texts
    chance = random.Random(4)
    vocabulary = ["Embolus", "pulmonary", "no", "ÉTAT", "lung", "clear", "fracture", "seen"]
    rows = [(i % 90, " ".join(chance.choices(vocabulary, k=chance.randint(1, 12))) + ".") for i in range(150)] + [(1, None), (2, ""), (3, "embolus")] * 2
    table = [(i, 1, datetime(2025, 1, 1), False, t) for i, t in rows]
    src = write_tables(spark, f"{workdir}/src", {"reports": table})

    def found(query, k):
        return sorted((r.rank, r.report_id, round(r.score, 9), r.report_text) for r in search.ranked_report_search(spark, src, query, k).collect())
    assert found("pulmonary embolus", 20) == plain_ranking(rows, "pulmonary embolus", 20)
    built = []
    monkeypatch.setattr(search, "build_index", lambda *a, build=search.build_index: built.append(a) or build(*a))
    assert found("état, Embolus embolus", 500) == plain_ranking(rows, "état embolus", 500)
    assert found("nowhere", 5) == [] and found("", 5) == [] and not built
    pq.write_table(spark.createDataFrame(table[:40], SCHEMAS["reports"]).toArrow(), f"{src}/reports.parquet")
    assert found("lung", 9) == plain_ranking(rows[:40], "lung", 9) and len(built) == 1


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_misspelt_patients_are_all_pairs_one_edit_apart(spark):
    # invented patients
    chance = random.Random(2)
    names = ["Ann  Lee", "ANN LEE", "Ann Leé", "An Lee", "Anne Lee", "Nan Lee", "Bob\tRay", " Bob Ray ", "Bob  Rays", "", None, "aa", "aaa", "🙂a", "a"]
    rows = [(i % 60, chance.choice(names), chance.choice(["1980-01-02", " 1980-01-02", "1980-01-03", "1981-01-03", "bad", None]), "F") for i in range(300)]
    entries = {(i, f"{' '.join(n.lower().split())}|{d.strip()}") for i, n, d, _ in rows if n and n.strip() and d and d != "bad"}
    expected = {(i, j) for i, a in entries for j, b in entries if i < j and one_edit(a, b)}
    found = identity.build_misspelt_pairs(spark.createDataFrame(rows, SCHEMAS["patients"])).collect()
    assert len(found) == len(expected) > 50 and {tuple(r) for r in found} == expected


def test_misspelt_patients_keep_their_keys_out_of_broadcasts(spark, workdir):
    # invented patients, in a file far below the size that Spark broadcasts
    rows = [(i, f"{'Ann' * 40} {i}", "1980-01-02", "F") for i in range(12)]
    source = write_tables(spark, workdir, {"patients": rows})
    pairs = identity.misspelt_patients(spark, source)
    assert len(pairs.collect()) == 45 + 4  # any two single digits; 10 with 0, 1 and 11; 11 with 1
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
