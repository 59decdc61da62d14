"""Reading corpus tables and keeping intermediate tables on shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.session import checkpoint_root


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder``, a Parquet file or a folder of part files."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A folder of its own below the cluster's shared checkpoint folder; nothing is there yet."""
    return f"{checkpoint_root(spark)}/radlens/corpus/{purpose}-{uuid.uuid4().hex}"


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores behind it while ``frame`` has such a column; case doesn't count."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def settled(frame: DataFrame, purpose: str) -> DataFrame:
    """``frame`` written to shared storage and read back.

    Later steps then read files instead of repeating the work, and the loss of
    an executor costs only the tasks that ran on it. Spark deletes the shuffle
    files of finished steps when their plans are collected as garbage, which a
    driver with free memory puts off; asking for it here keeps executors' disks free.
    """
    folder = new_folder(frame.sparkSession, purpose)
    frame.sparkSession.sparkContext._jvm.System.gc()
    frame.write.option("compression", "zstd").parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def document_key(id_column: str, text_column: str) -> Column:
    """A number for a document's id and text together, for ids that may be null or repeated."""
    return F.xxhash64(F.col(id_column), F.col(text_column))


def numbered(frame: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``text`` (null becomes empty) and ``row``, which tells rows of equal ids apart."""
    return frame.select(F.col(id_column).alias("id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
