"""Operators over small tables with odd rows, built here."""

import os
import re
import time
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from radlens.llm import (block_labeller, byte_pairs, decontamination, exact_dedup, license_scan, ngram_model, page_blocks,
                         quality_model, sharding, similarity_join, token_store)
from radlens.llm.tables import new_folder

LONG = " ".join(f"word{i}" for i in range(300))
# made up for the test: copies, a near copy, odd and very long texts, extra columns with clashing names
ROWS = [(1, LONG, "a", 1), (2, LONG, "b", 2), (3, LONG + " more", "c", 3), (4, None, "d", None), (5, "", None, 5), (6, "one Two", "f", 6),
        (7, "Licensed under the Apache License, Version 2.0. " + "x " * 50_000, "g", 7), (None, "no id", "h", 8), (8, "See CC BY; the MIT license", "i", 9)]
SCHEMA = "doc_id long, text string, id string, score int"


@pytest.fixture(scope="module")
def docs(spark):
    folder = new_folder(spark, "test-docs")
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(folder)
    return spark.read.parquet(folder)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(frame):
    return {r.doc_id: r for r in frame.collect()}


def test_exact_copies(docs, nothing):
    got = by_id(exact_dedup.label_copies(docs))
    assert {i: (r.keep_id, r.group_size, r.kept) for i, r in got.items()} == {
        1: (2, 2, False), 2: (2, 2, True), 3: (3, 1, True), 4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), 7: (7, 1, True),
        None: (None, 1, True), 8: (8, 1, True)}
    kept = exact_dedup.drop_copies(docs.union(docs))
    assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} == {ROWS[i] for i in (1, 2, 4, 5, 6, 7, 8)}
    nulls = exact_dedup.drop_copies(docs.where("doc_id = 4"))
    assert [tuple(r) for r in nulls.collect()] == [ROWS[3]]
    assert exact_dedup.label_copies(nothing).count() == 0


def test_similar_texts(docs, nothing):
    got = by_id(similarity_join.similarity_components(docs))
    assert {i: r.component_id for i, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 4, 5: 5, 6: 6, 7: 7, None: None, 8: 8}
    assert (got[4].n_shingles, got[6].n_shingles, got[1].n_shingles) == (0, 1, 297)
    assert sorted(r.doc_id or 0 for r in similarity_join.drop_similar(docs).collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert similarity_join.similarity_components(nothing).count() == 0


def test_large_families_lose_no_link(spark):
    # made up for the test: near copies around one text, chains of links, and sets that only share a family
    random = np.random.default_rng(6)
    base = random.integers(1, 2**60, 60).astype(np.uint64)
    sets = []
    for i in range(400):
        own = (base if i % 8 else sets[-8 if i % 64 and i else 0] if sets else base).copy()
        changed = random.choice(60, 3 if i % 8 else 4 if i % 64 else 40, replace=False)
        own[changed] = random.integers(1, 2**60, len(changed))
        sets.append(np.sort(own))
    rows = [(i.to_bytes(2), 1, 10, s.tobytes()) for i, s in enumerate(sets)]
    frame = spark.createDataFrame(rows, "digest binary, family long, blocks int, tokens binary")
    linked = {bytes(r.node): bytes(r.component) for r in similarity_join.link_families(frame, 85, block_sets=40).collect()}
    expected = similarity_join.link_sets(sets, 85)
    assert len(set(expected)) > 5
    assert [int.from_bytes(linked.get(row[0], row[0])) for row in rows] == expected.tolist()


def test_components_equal_all_pairs(spark):
    # made up for the test: pairs a little above and below the threshold, chains of edits, repeated rows, short texts
    random = np.random.default_rng(8)
    texts = ["", None, "two words", "Two  WORDS", "two words more"]
    for _ in range(150):
        words = [f"w{n}" for n in random.integers(0, 10**6, 80)]
        texts.append(" ".join(words))
        for _ in range(random.integers(1, 4)):
            for at in random.choice(80, random.integers(1, 4), replace=False):
                words[at] += "x"
            texts.append(" ".join(words))
    texts.append(texts[9])
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    label, links = list(range(len(texts))), 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                links += 1
                label = [min(label[i], label[j]) if x in (label[i], label[j]) else x for x in label]
    assert links > 100
    got = by_id(similarity_join.similarity_components(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [(got[i].n_shingles, got[i].component_id) for i in range(len(texts))] == [(len(s), label[i]) for i, s in enumerate(sets)]


def plain_passages(text, items, window=10):
    """Hit words of a text, and every maximal match as (item, item word, word, length)."""
    words = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in (text, *items.values())]
    own, hits, found = words[0], set(), set()
    for name, item in zip(items, words[1:]):
        size = min(window, len(item))
        for i in range(len(item) - size + 1 if item else 0):
            for j in range(len(own) - size + 1):
                if own[j:j + size] == item[i:i + size]:
                    hits |= {*range(j, j + size)}
                    if not (i and j and own[j - 1] == item[i - 1]):
                        n = size
                        while i + n < len(item) and j + n < len(own) and own[j + n] == item[i + n]:
                            n += 1
                        found.add((name, i, j, n))
    return len(own), len(hits), found


def test_passages(spark, docs, nothing):
    texts = {"a": " ".join(f"WORD{i}" for i in range(20, 32)), "b": "one two", "c": None, "d": "absent words",
             "e": " ".join(f"word{i}" for i in [*range(25, 40), *range(100, 115), 7])}
    items = spark.createDataFrame(list(texts.items()), "item_id string, text string")
    twice = docs.union(docs.where("doc_id = 3"))  # a repeated row
    rows = decontamination.find_passages(twice, items).collect()
    assert len(rows) == len(ROWS) + 1
    for r in rows:
        text = next(t for i, t, *_ in ROWS if i == r.doc_id)
        n_words, n_hit, found = plain_passages(text and text[:5000], texts)
        assert (r.n_hit, r.contaminated, {tuple(m) for m in r.matches}) == (n_hit, n_hit > 0, found)
        assert r.n_words == n_words or len(text) > 5000
    assert sorted(decontamination.find_passages(twice, items, block_words=1).collect(), key=str) == sorted(rows, key=str)  # one item a block
    assert sorted(r.doc_id or 0 for r in decontamination.drop_contaminated(docs.withColumn("_document", F.lit(1)), items).collect()) == [0, 4, 5, 7, 8]
    assert decontamination.find_passages(docs, items.limit(0)).where("contaminated").count() == 0
    assert decontamination.find_passages(nothing, items).count() == 0


def test_null_and_repeated_ids_drop_no_other_document(spark):
    copy, leak = " ".join(f"w{i}" for i in range(60)), " ".join(f"q{i}" for i in range(12))
    rows = [(None, copy + " x"), (5, copy + " y"), (5, "another text"), (3, copy), (None, "one two three four five six seven " + leak), (7, leak), (7, "clean")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = similarity_join.drop_similar(docs).collect()
    assert {tuple(r) for r in kept} == set(rows[2:])
    items = spark.createDataFrame([("a", leak)], "item_id string, text string")
    assert {tuple(r) for r in decontamination.drop_contaminated(docs, items).collect()} == {*rows[:4], rows[6]}
    nameless = docs.where("doc_id is null or doc_id = 5").where("text like 'w0 %'")
    assert [r.doc_id for r in similarity_join.drop_similar(nameless).collect()] == [5]


def test_licenses(docs, nothing):
    got = by_id(license_scan.scan_licenses(docs))
    assert (got[7].base_labels, got[7].labels, got[7].n_base, got[7].first_word) == ("apache", "apache,apache-2.0", 1, 3)
    assert (got[8].base_labels, got[8].n_base, got[8].first_word, got[8].last_word, got[8].score) == ("cc-by,mit", 2, 1, 4, 1.0)
    assert (got[4].n_words, got[4].n_base, got[4].first_word, got[4].labels, got[4].score) == (0, 0, None, "", 0.0)
    assert license_scan.scan_licenses(nothing).count() == 0


def test_licences_of_other_versions_and_variants(spark):
    texts = {"Licensed under the GNU General Public License version 2": "gpl",
             "Licensed under the GNU General Public License, either version 3": "gpl,gpl-3.0",
             "Licensed under the GNU Lesser General Public License version 3": "",
             "licensed under CC BY-NC-SA 4.0": "cc-by", "licensed under CC BY-NC 4.0": "cc-by,cc-by-nc-4.0",
             "licensed under CC BY-NC version 4.0": "cc-by,cc-by-nc-4.0",
             "Licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "",
             "Licensed under the Apache License, Version 2.0": "apache,apache-2.0"}
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_scattered_words_are_no_notice(spark):
    notice = next(t for t, label in license_scan.NOTICES.items() if label == "bsd").split()
    texts = [" ".join(w + " filler" for w in notice), " ".join([*notice[:5], "two", "more", *notice[5:12], "here", *notice[12:]]),
             " ".join(w + (" filler" if i % 2 else "") for i, w in enumerate(notice))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.doc_id: r.labels for r in license_scan.scan_licenses(docs).collect()} == {0: "", 1: "bsd", 2: ""}


def test_shards(spark, nothing):
    ids = spark.range(5000).selectExpr("id AS doc_id", "'t' AS text")
    rows = sharding.assign_shards(ids, [1.0, 2.0, 1.0]).collect()
    assert all(r.grown_shard in (r.shard, 3) for r in rows)
    for shard, share in enumerate((0.25, 0.5, 0.25)):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and abs(len(slots) / 5000 - share) < 0.03
    assert sharding.assign_shards(nothing, [1.0]).count() == 0


def test_language_model_base(docs, nothing):
    got = by_id(ngram_model.score_texts(docs))
    tokens = {i: [*re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), None] for i, t, *_ in ROWS}
    learned = [w for i, ws in tokens.items() if zlib.crc32(b"" if i is None else str(i).encode()) % 7 != 2 for w in ws]
    for i, r in got.items():
        expected = sum(np.log10((learned.count(w) + 1) / (len(learned) + len(set(learned)) + 1)) for w in tokens[i][:400])
        assert (r.n_tokens, r.train_tokens) == (len(tokens[i]), len(learned)) and r.score < 0
        assert len(tokens[i]) > 400 or np.isclose(r.base_score, expected)
    assert ngram_model.score_texts(nothing).count() == 0


def test_quality_model(spark, nothing):
    # made up for the test: good texts are prose, poor ones shout symbols
    texts = spark.createDataFrame([(i, "calm words in a row. " * (1 + i % 5) if i % 2 else "###!! $$$ " * (1 + i % 7)) for i in range(400)] + [(400, None)],
                                  "doc_id long, text string")
    labels = texts.selectExpr("doc_id", "cast(doc_id % 2 AS int) AS quality").where("doc_id < 400")
    scored = quality_model.score_quality(texts, quality_model.train(texts, labels)).collect()
    assert all((r.score >= 0.5) == (r.doc_id % 2 == 1) for r in scored if r.doc_id < 400) and all(0 <= r.score <= 1 for r in scored)
    constant = quality_model.train(texts, labels.limit(0))
    clashing = texts.selectExpr("*", "1 AS _text", "2 AS _Score", "'x' AS label", "if(doc_id % 3 = 0, null, doc_id) AS n_chars")
    kept = quality_model.drop_poor(clashing, labels)
    assert kept.columns == clashing.columns and {r.doc_id for r in kept.collect() if r.doc_id < 400} <= {*range(1, 400, 2)}
    assert quality_model.score_quality(nothing, constant, score_column="new").count() == 0


def test_page_text(spark):
    page = "<nav><a>Menu</a></nav><article><h1>Title {0}</h1><p>Some text number {0} here.</p></article><footer>All rights</footer>"
    pages = spark.createDataFrame([(i, page.format(i), "u") for i in range(300)] + [(300, None, "u"), (301, "", "u")], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in block_labeller.extract_text(pages, block_labeller.train(pages)).collect()}
    assert got == {i: f"Title {i}\nSome text number {i} here." for i in range(300)} | {300: "", 301: ""}


def test_pages_with_broken_tags():
    # made up for the test: stray, missing and unclosed quotes, and a page of nothing else
    pages = {"<p title='it's'>Text one don't go</p><p>Second</p>": ["Text one don't go", "Second"],
             '<p class="a"">He said "hello" and left.</p>': ['He said "hello" and left.'],
             "<p data-x = 'a>b' checked>In</p><p>1 < 2 & 3 > 2</p>": ["In", "1 < 2 & 3 > 2"],
             '<p>Before</p><p title="never closed>lost': ["Before"], "": [], '<a x="' * 170_000: []}
    started = time.process_time()
    assert {page: [b.text for b in page_blocks.read_blocks(page)] for page in pages} == pages
    assert time.process_time() - started < 2


def test_page_columns_may_clash(spark):
    pages = spark.createDataFrame([(1, "<p>Only text</p>", "a", "b")], "page_id long, html string, _html string, text string")
    got = block_labeller.extract_text(pages, None)
    assert got.columns == ["page_id", "_html", "text"] and [tuple(r) for r in got.collect()] == [(1, "a", "Only text")]
    assert block_labeller.extract_text(pages.limit(0), None).count() == 0


@pytest.mark.parametrize("mark", ["article", "section"])
def test_page_text_of_long_or_unmarked_pages(spark, mark):
    text = "word " * 5000 + "end"
    page = f"<nav><a>Menu</a></nav><{mark}><h1>Title</h1><p>{text}</p></{mark}><footer>All rights</footer>"
    pages = spark.createDataFrame([(i, page) for i in range(200)], "page_id long, html string")
    got = block_labeller.extract_text(pages, block_labeller.train(pages)).collect()
    assert {r.text for r in got} == {f"Title\n{text}"}


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")
def test_tokens(spark, docs, nothing):
    got = by_id(byte_pairs.encode_and_decode(docs))
    assert {i: bytes(r.decoded).decode() for i, r in got.items()} == {i: t or "" for i, t, *_ in ROWS}
    folder = new_folder(spark, "test-tokens")
    token_store.write_tokens(docs, folder, os.path.join(os.environ["TOKENIZER_DIR"], token_store.TOKENIZER_FILE))
    stored = sorted(token_store.read_tokens(spark, folder).collect(), key=lambda r: r.id or 0)
    assert [bytes(r.tokens) for r in stored] == [bytes(got[r.id].ids) + bytes(4) for r in stored]
    starts = token_store.with_starts(spark, folder, token_store.read_tokens(spark, folder).drop("tokens")).orderBy("start").collect()
    assert [r.id for r in starts] == [None, 1, 2, 3, 4, 5, 6, 7, 8] and starts[0].start == 0
    assert byte_pairs.encode_and_decode(nothing).count() == 0
