"""Shards by weighted rendezvous hashing of a stable record key.

Each shard draws a number for each key, and the key goes to the shard with the
lowest draw. Adding a shard changes a record's place only when the new shard
draws lowest, so records move to the new shard and nowhere else; a shard with
twice the weight gets twice the records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlens.llm.tables import corpus_table

LAW = "key"


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """Shard number of a key, from 0; null keys share one shard.

    Each draw is exponential with the shard's weight as its rate, computed from
    the top 53 bits of a hash of key and shard.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a weight above 0")
    draws = []
    for shard, weight in enumerate(weights):
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double") + 0.5) / float(2**53)
        draws.append(F.struct((-F.log(uniform) / weight).alias("draw"), F.lit(shard).alias("shard")))
    return F.least(*draws)["shard"] if len(draws) > 1 else F.lit(0)


def number_within(frame: DataFrame, group: str, key: str, buckets: int = 4096) -> DataFrame:
    """``frame`` with ``slot``: 0, 1, 2, ... without gaps within each value of ``group``.

    Rows are dealt into hash buckets of their key; a bucket's first slot is the
    number of rows in the buckets before it. No task sees a whole group, only
    one bucket of it, and the running sum covers one row per bucket.
    """
    dealt = frame.withColumn("_bucket", F.pmod(F.xxhash64(F.lit("slot"), key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_rows"))
               .select(group, "_bucket", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    place = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(key)) - 1
    return (dealt.withColumn("_place", place).join(offsets, [group, "_bucket"])
            .withColumn("slot", (F.col("_offset") + F.col("_place")).cast("long"))
            .drop("_bucket", "_place", "_offset"))


def assign_shards(docs: DataFrame, weights: Sequence[float], id_column: str = "doc_id",
                  text_column: str = "text", added_weight: float = 1.0) -> DataFrame:
    """Place of every record: id, ``size``, ``text_crc32``, ``law``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 length plus 1 (1 for a null text), and
    ``grown_shard`` is the shard once another one of ``added_weight`` is there.
    Rows with the same id share a shard and have slots of their own.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    key = F.col(id_column)
    placed = docs.select(key, (F.octet_length(text).cast("long") + 1).alias("size"),
                         F.crc32(text.cast("binary")).alias("text_crc32"), F.lit(LAW).alias("law"),
                         rendezvous_shard(key, weights).alias("shard"),
                         rendezvous_shard(key, [*weights, added_weight]).alias("grown_shard"))
    return number_within(placed, "shard", id_column).select(
        id_column, "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into eight equal shards."""
    return assign_shards(corpus_table(spark, folder, "documents"), [1.0] * 8)
