"""Publishing run outputs: one partition per run, current = latest successful run.

Plain Parquet has no atomic table swap, so a run writes its rows to its own
``job_id`` partition (a retry overwrites only that partition) and then appends
SUCCESS to the run log. The run log is the commit point: the current output is
the partition of the latest successful run and the archive holds the earlier
successful ones. A failed run's partition is never current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radlens.sinks.audit import SUCCESS, latest_run_status
from radlens.sources.readers import read_or_empty


def write_run_partition(df: DataFrame, path: str, job_id: str, column: str = "job_id") -> None:
    """Write ``df`` as the ``column=job_id`` partition of the table at ``path``."""
    (df.withColumn(column, F.lit(job_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(column).parquet(path))


def read_runs(spark: SparkSession, path: str, schema: T.StructType,
              column: str = "job_id") -> DataFrame:
    """All run partitions of the table, read with an explicit schema.

    An empty run writes no files, so the schema cannot be inferred from them.
    """
    full = T.StructType(list(schema.fields) + [T.StructField(column, T.StringType())])
    return read_or_empty(spark, path, full)


def read_run(spark: SparkSession, path: str, schema: T.StructType, job_id: str,
             column: str = "job_id") -> DataFrame:
    """One run's published rows, read from its own partition folder only.

    Reading the partition directly avoids listing every earlier run; a run
    that published no rows has no folder and gives an empty frame.
    """
    return read_or_empty(spark, f"{path}/{column}={job_id}", schema)


def successful_runs(events: DataFrame, job_name: str) -> DataFrame:
    """job_id and end_time of every run of ``job_name`` whose final status is SUCCESS."""
    final = latest_run_status(events)
    return (final.where((F.col("job_name") == F.lit(job_name)) & (F.col("status") == F.lit(SUCCESS)))
            .select("job_id", "end_time"))


def current_and_archive(runs: DataFrame, events: DataFrame, job_name: str,
                        column: str = "job_id") -> tuple[DataFrame, DataFrame]:
    """Split published rows into the current run's and the archived earlier runs'.

    The run ranking is a tiny aggregate over the run log; the published rows are
    only filtered by a semi join, so partition pruning applies per run.
    """
    ok = successful_runs(events, job_name)
    latest = ok.agg(F.max_by("job_id", F.struct("end_time", "job_id")).alias(column))
    current = runs.join(latest, column, "left_semi")
    archive = runs.join(ok.select(column), column, "left_semi").join(latest, column, "left_anti")
    return current, archive
