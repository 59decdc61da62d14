"""Per-micro-batch change logs and their current view.

``foreachBatch`` writes every micro-batch as its own ``batch_id`` partition with
dynamic partition overwrite, so a micro-batch replayed after a failure replaces
its earlier output instead of duplicating it. An upsert table is the change log
read back with the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from radlens.sources.readers import read_or_empty

BATCH = "batch_id"


def write_batch(path: str):
    """A ``foreachBatch`` function appending each micro-batch as partition ``batch_id``."""
    def _write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(BATCH).parquet(path))
    return _write


def read_changes(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The change log under ``schema`` plus ``batch_id``; empty before the first micro-batch."""
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    return read_or_empty(spark, path, full)


def current_view(changes: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest micro-batch that wrote each key.

    The latest batch per key is a small aggregate joined back on (keys,
    batch_id); all rows a batch wrote for a key are kept together.
    """
    latest = changes.groupBy(*keys).agg(F.max(BATCH).alias(BATCH))
    return changes.join(latest, [*keys, BATCH], "left_semi").drop(BATCH)


def run_to_completion(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
