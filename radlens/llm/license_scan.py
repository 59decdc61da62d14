"""Licence notices in texts, found by diagonal voting.

Every pair of neighbouring words of every text is hashed and joined to the
positions it has in a fixed set of licence templates. A pair at word ``p`` of a
text and position ``t`` of a template votes for the diagonal ``p - t``: a notice
quoted word for word has all its votes on one diagonal, one with inserted or
missing words on a few neighbouring ones. Neighbouring diagonals are merged, and
a span counts when it covers enough of the template's word pairs, among them all
that name the licence's version or variant.

Votes are combined as bit masks of template positions, so the join's matches
shrink to one row per diagonal before they are shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table, numbered
from radlens.llm.words import ALPHANUMERIC, shingles, slices, split_words

#: Short phrases that name a licence. Every place where one stands counts.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices, which need not name the licence. Words in brackets
#: tell it from other versions and variants, so each such run must stand in the text unbroken.
NOTICES = {
    "licensed under the [apache license] version [2 0]": "apache-2.0",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2.0",
    "licensed under the [gnu general public license] [version 3]": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the [gnu general "
    "public license] as published by the free software foundation": "gpl",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files the software to deal in the software without restriction": "mit",
    "redistribution and use in source and binary forms with or without modification are permitted provided that "
    "the following conditions are met": "bsd",
    "this source code form is subject to the terms of the [mozilla public license] v [2 0]": "mpl-2.0",
    "licensed under [cc by nc 4 0]": "cc-by-nc-4.0",
    "licensed under [cc by nc version 4 0]": "cc-by-nc-4.0",
    "licensed under a [creative commons attribution 4 0] international license": "cc-by-4.0",
    "licensed under a [creative commons attribution cc by 4 0] international license": "cc-by-4.0",
}
PAIR = 2
MIN_SHARE = 0.8
DRIFT = 6  # words that a notice may gain or lose in all
_END_OF_TEXT = 0


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word pair of every text, and per text one end mark placed behind its last word."""
    for batch in batches:
        for start, end, data, offsets in slices(batch.column("text")):
            words = split_words(data, offsets, ALPHANUMERIC)
            grams, at = shingles(words, PAIR)
            text = words.texts()[at]
            n = end - start
            text = np.concatenate([text, np.arange(n)])
            place = np.concatenate([at - words.first[text[:len(at)]], words.counts()])
            grams = np.concatenate([np.where(grams == 0, np.uint64(1), grams), np.full(n, _END_OF_TEXT, np.uint64)])
            rows = pa.array(text + start)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(rows), batch.column("row").take(rows), pa.array(place), pa.array(grams.view(np.int64))],
                ["id", "row", "place", "gram"])


def template_positions(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """Word pairs of every template: ``gram``, ``template``, ``position`` and what the template says."""
    rows = [(_END_OF_TEXT, -1, 0, 1, 1, None, False)]
    for number, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        column = pa.array([text])
        _, _, data, offsets = next(slices(column))
        grams, _ = shingles(split_words(data, offsets, ALPHANUMERIC), PAIR)
        if len(grams) > 63:
            raise ValueError(f"a licence template has at most 64 words: {text!r}")
        rows += [(int(g), number, p, 1 << p, len(grams), label, number < len(phrases))
                 for p, g in enumerate(grams.view(np.int64))]
    return spark.createDataFrame(rows, "gram long, template int, position int, bit long, pairs int, label string, phrase boolean")


def naming_runs(template: str) -> list[int]:
    """Per run of words in brackets, the bit mask of its word pairs' positions in the template."""
    masks = []
    for run in re.finditer(r"\[([^\]]*)\]", template):
        before, words = (len(re.findall(r"\w+", part)) for part in (template[:run.start()], run[1]))
        masks.append(((1 << (words - 1)) - 1) << before)
    return masks


def scan_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Licences named or quoted in every text.

    Words are runs of ASCII letters and digits and of characters beyond ASCII,
    with A-Z lower-cased. Columns: the id, ``n_words``, ``n_base`` (places where
    a phrase stands), ``first_word`` and ``last_word`` (first and last such
    place, words from 0), ``base_labels`` (of phrases), ``labels`` (of phrases
    and notices), ``score`` (the largest share of a phrase or notice found, 0
    without one) and ``first_notice`` (word at which the first notice starts).
    A null or wordless text has no licences.
    """
    templates = template_positions(docs.sparkSession, phrases, notices)
    pairs = numbered(docs, id_column, text_column).mapInArrow(_pairs, "id long, row long, place long, gram long")
    # the templates are a few hundred rows whatever the corpus size
    votes = (pairs.join(F.broadcast(templates), "gram")
             .withColumn("diagonal", F.col("place") - F.col("position"))
             .groupBy("id", "row", "template", "pairs", "label", "phrase", "diagonal")
             .agg(F.bit_or("bit").alias("seen")))
    # bits of the naming runs that stand unbroken on a diagonal, and of all that the template has
    named = wanted = F.lit(0)
    for number, text in enumerate([*phrases, *notices]):
        if runs := naming_runs(text):
            whole = [F.when(F.col("seen").bitwiseAND(F.lit(run)) == run, 1 << i).otherwise(0) for i, run in enumerate(runs)]
            named = F.when(F.col("template") == number, sum(whole[1:], whole[0])).otherwise(named)
            wanted = F.when(F.col("template") == number, (1 << len(runs)) - 1).otherwise(wanted)
    # neighbouring diagonals are merged up to a fixed distance, so scattered words never add up to a notice
    near = Window.partitionBy("row", "template").orderBy("diagonal").rangeBetween(0, DRIFT)
    exact = F.col("phrase") | (F.col("template") < 0)

    def merged(bits: str) -> Column:
        return F.when(exact, F.col(bits)).otherwise(F.bit_or(bits).over(near))
    spans = votes.withColumn("named", named).select(
        "id", "row", "template", "pairs", "label", "phrase", F.bit_count(merged("seen")).alias("found"), merged("named").alias("named"),
        F.col("diagonal").alias("start"))
    share = F.col("found") / F.col("pairs")
    found = spans.where(share >= F.when(F.col("phrase"), 1.0).otherwise(MIN_SHARE)).where(F.col("named") == wanted).withColumn("share", share)
    is_text, is_phrase = F.col("template") < 0, F.col("phrase")
    is_notice = ~is_text & ~is_phrase

    def labels(which):
        return F.concat_ws(",", F.array_sort(F.collect_set(F.when(which, F.col("label")))))
    return (found.groupBy("id", "row").agg(
        F.max(F.when(is_text, F.col("start"))).alias("n_words"),
        F.count_if(is_phrase).alias("n_base"),
        F.min(F.when(is_phrase, F.col("start"))).alias("first_word"),
        F.max(F.when(is_phrase, F.col("start"))).alias("last_word"),
        labels(is_phrase).alias("base_labels"), labels(~is_text).alias("labels"),
        F.coalesce(F.max(F.when(~is_text, F.col("share"))), F.lit(0.0)).alias("score"),
        F.min(F.when(is_notice, F.when(F.col("start") > 0, F.col("start")).otherwise(0))).alias("first_notice"))
        .drop("row").withColumnRenamed("id", id_column))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(corpus_table(spark, folder, "documents"))
