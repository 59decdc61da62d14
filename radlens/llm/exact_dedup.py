"""Exact deduplication of texts that a group of any size cannot slow down.

Copies are combined in three steps, each of which groups by the full text and
not by its digest alone: within every input task (the map side of the
aggregate), within every (digest, salt) group, and across salts. A text with
billions of copies reaches the last step as one row per salt. Only built-in
expressions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table


def _keyed(docs: DataFrame, id_column: str, text_column: str, salts: int) -> DataFrame:
    """Id, text, its digest, a salt, and the row's other columns with a mark for a null text."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    others = [F.col(f"`{c}`") for c in docs.columns if c != text_column]
    return docs.select(F.col(id_column).alias("_id"), text.alias("_text"), F.unhex(F.sha2(text, 256)).alias("_digest"),
                       F.pmod(F.hash(id_column), F.lit(salts)).alias("_salt"),
                       F.struct(F.struct(*others).alias("others"), F.col(text_column).isNull().alias("no_text")).alias("_row"))


def label_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16) -> DataFrame:
    """Per row: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows with identical texts form a group, in which the largest id stays. A
    null text counts as empty; a null id loses to any other and is kept only
    in a group without ids. Rows that repeat both id and text get the same
    verdict. Should two different texts ever share a SHA-256 digest, the job
    fails rather than merging them.
    """
    keyed = _keyed(docs, id_column, text_column, salts)
    salted = keyed.groupBy("_digest", "_salt", "_text").agg(F.max("_id").alias("best"), F.count(F.lit(1)).alias("n"))
    whole = salted.groupBy("_digest", "_text").agg(F.max("best").alias("best"), F.sum("n").alias("n"),
                                                   F.collect_set("_salt").alias("salts"))
    groups = whole.groupBy("_digest").agg(F.max("best").alias("keep_id"), F.sum("n").alias("group_size"),
                                          F.count(F.lit(1)).alias("texts"), F.flatten(F.collect_list("salts")).alias("salts"))
    size: Column = F.when(F.col("texts") == 1, F.col("group_size")).otherwise(
        F.raise_error(F.lit("different texts share a SHA-256 digest")).cast("long"))
    verdicts = groups.select("_digest", F.explode("salts").alias("_salt"), "keep_id", size.alias("group_size"))
    return (keyed.select("_id", "_digest", "_salt").join(verdicts, ["_digest", "_salt"])
            .select(F.col("_id").alias(id_column), "keep_id", "group_size",
                    F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                    F.lower(F.hex("_digest")).alias("text_sha256")))


def drop_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", salts: int = 16) -> DataFrame:
    """The row with the largest id of every distinct text, with all its columns.

    Texts compare as in :func:`label_copies`; of rows that repeat id and text
    one stays.
    """
    keyed = _keyed(docs, id_column, text_column, salts)
    best = F.max_by("_row", F.struct("_id")).alias("_row")
    salted = keyed.groupBy("_digest", "_salt", "_text").agg(best, F.max("_id").alias("_id"))
    kept = salted.groupBy("_digest", "_text").agg(best)
    text = F.when(~F.col("_row.no_text"), F.col("_text")).alias(text_column)
    return kept.select(*[text if c == text_column else F.col(f"_row.others.`{c}`") for c in docs.columns])


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return label_copies(corpus_table(spark, folder, "documents"))
