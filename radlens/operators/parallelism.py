"""Spreading the rows of few input splits over the cluster, and of hot join keys over tasks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPREAD = "spark.radlens.spreadPartitions"


def spread_rows(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """``df`` dealt round-robin to ``partitions`` before CPU-heavy work on its rows.

    Without a number here or in the session setting ``spark.radlens.spreadPartitions``
    the input's own splits are kept, which suits large inputs. Set it where a feed
    comes as a few files of one row group each. Spark sorts rows before dealing
    them out, so a retried task sees the same rows.
    """
    target = partitions or int(df.sparkSession.conf.get(SPREAD, "0"))
    return df.repartition(target) if target else df


def salted_join(large: DataFrame, small: DataFrame, key: str, spread_by: str | Column, how: str = "inner",
                salts: int = 16) -> DataFrame:
    """Equi-join on ``key`` in which a hot key of ``large`` is shared by ``salts`` tasks.

    ``spread_by`` tells rows of one key apart. Every row of ``small`` is repeated
    per salt, so ``small`` should hold few columns. ``how`` is 'inner' or 'left'.
    """
    salted = large.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(salts)).cast("int"))
    repeated = small.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    return salted.join(repeated, [key, "_salt"], how).drop("_salt")
