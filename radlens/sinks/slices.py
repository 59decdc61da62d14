"""Tables kept as replaceable slices, such as one day, month or batch each.

A run writes its rows to a folder of its own and then notes in the table's
ledger which slices it replaced, slices left without rows included. The current
rows of a slice are those of the last run that replaced it. Nothing is deleted:
results read from an earlier run stay readable, and a run that stops before its
ledger entry changes nothing.

The ledger has one row per slice and run, so its current state (one row per
slice) is small enough to plan with: readers list only the folders of runs that
still own a slice, however many runs came before.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radlens.sources.readers import read_or_empty

RUN = "run"
LEDGER = T.StructType([
    T.StructField("slice", T.StringType()), T.StructField(RUN, T.StringType()),
    T.StructField("fingerprint", T.StringType()),
])


def replace_slices(rows: DataFrame, path: str, column: str, slices: dict[str | None, str | None]) -> None:
    """Make ``rows`` the whole content of ``slices`` in the table at ``path``.

    ``column`` holds each row's slice. ``slices`` maps every replaced slice to a
    fingerprint of its input, or to None where the caller keeps none.
    """
    run = f"{time.time_ns():020d}-{uuid.uuid4().hex}"
    rows.write.option("maxRecordsPerFile", 5_000_000).partitionBy(column).parquet(f"{path}/rows/{RUN}={run}")
    entries = [(name, run, fingerprint) for name, fingerprint in slices.items()]
    rows.sparkSession.createDataFrame(entries, LEDGER).coalesce(1).write.mode("append").parquet(f"{path}/ledger")


def current_slices(spark: SparkSession, path: str) -> dict[str | None, tuple[str, str | None]]:
    """Every slice with the run that replaced it last and that run's fingerprint."""
    last = read_or_empty(spark, f"{path}/ledger", LEDGER).groupBy("slice").agg(
        F.max(F.struct(RUN, "fingerprint")).alias("last"))
    return {r["slice"]: (r["last"][RUN], r["last"]["fingerprint"]) for r in last.collect()}


def _one_of(column: str, slices: list[str | None]) -> Column:
    named = F.col(column).isin([s for s in slices if s is not None])
    return named | F.col(column).isNull() if None in slices else named


def current_rows(spark: SparkSession, path: str, schema: T.StructType, column: str) -> DataFrame:
    """The table's current rows: ``schema`` and the slice column."""
    by_run: dict[str, list[str | None]] = {}
    for name, (run, _) in current_slices(spark, path).items():
        by_run.setdefault(run, []).append(name)
    full = T.StructType([*schema.fields, T.StructField(RUN, T.StringType()), T.StructField(column, T.StringType())])
    wanted = F.lit(False)
    for run, slices in by_run.items():
        wanted = wanted | ((F.col(RUN) == F.lit(run)) & _one_of(column, slices))
    if not by_run:
        return spark.createDataFrame([], full).drop(RUN)
    folders = [f"{path}/rows/{RUN}={run}" for run in by_run]
    return spark.read.schema(full).option("basePath", f"{path}/rows").parquet(*folders).where(wanted).drop(RUN)
