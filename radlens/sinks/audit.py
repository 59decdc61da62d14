"""Append-only run log and the latest status of each run.

Every run appends a STARTED event, then SUCCESS or FAILED with the error.
Events are never rewritten; the state of a run is derived from its events.
"""

from __future__ import annotations

import contextlib
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.sources.schemas import RUN_AUDIT

STARTED, SUCCESS, FAILED = "STARTED", "SUCCESS", "FAILED"


def _now() -> datetime:
    return datetime.now().replace(tzinfo=None)


class RunLog:
    """An append-only Parquet table of run status events at ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def append(self, job_id: str, job_name: str, start_time: datetime,
               end_time: datetime | None, status: str, error_message: str | None = None) -> None:
        event = self.spark.createDataFrame(
            [(job_id, job_name, start_time, end_time, status, error_message)], RUN_AUDIT)
        event.coalesce(1).write.mode("append").parquet(self.path)

    def events(self) -> DataFrame:
        return self.spark.read.schema(RUN_AUDIT).parquet(self.path)

    @contextlib.contextmanager
    def run(self, job_name: str, job_id: str | None = None):
        """Context manager recording STARTED, then SUCCESS or FAILED; errors re-raise."""
        job_id = job_id or str(uuid.uuid4())
        start = _now()
        self.append(job_id, job_name, start, None, STARTED)
        try:
            yield job_id
        except BaseException as exc:
            self.append(job_id, job_name, start, _now(), FAILED, f"{type(exc).__name__}: {exc}")
            raise
        self.append(job_id, job_name, start, _now(), SUCCESS)


def _final_event_rank() -> Column:
    """Sort key of a run's events: the maximum is its final event.

    Terminal events (SUCCESS, FAILED) outrank STARTED; among them the latest
    end_time wins, NULL counting as earliest, and FAILED wins a tie.
    """
    status = F.col("status")
    terminal = status.isin(SUCCESS, FAILED)
    return F.struct(
        terminal.alias("terminal"),
        (status == F.lit(STARTED)).alias("started"),
        F.col("end_time").isNotNull().alias("has_end"),
        F.col("end_time").alias("end"),
        (status == F.lit(FAILED)).alias("failed"),
    )


def latest_run_status(events: DataFrame) -> DataFrame:
    """One row per job_id with the fields of its final event.

    A single ``max(struct)`` aggregate: partial aggregation makes it skew safe and
    it never needs the events of a run in one place. Duplicate events are
    harmless because they are equal. Remaining ties (which only differ in
    non-ranking fields) are broken by the other columns, deterministically.
    """
    ranked = F.struct(
        _final_event_rank().alias("rank"),
        F.col("start_time"), F.col("job_name"), F.col("end_time"),
        F.col("status"), F.col("error_message"))
    return (events.groupBy("job_id").agg(F.max(ranked).alias("_final"))
            .select("job_id",
                    F.col("_final.job_name").alias("job_name"),
                    F.col("_final.start_time").alias("start_time"),
                    F.col("_final.end_time").alias("end_time"),
                    F.col("_final.status").alias("status"),
                    F.col("_final.error_message").alias("error_message")))
