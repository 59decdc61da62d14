"""Batch-run monitoring over the append-only run log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.functions.timing import minutes_between_exact
from radlens.plans.sql_fragments import final_run_events as _final
from radlens.sinks.audit import FAILED, STARTED, SUCCESS, latest_run_status
from radlens.sources.readers import read_table


def run_audit_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest known status of every run."""
    return latest_run_status(read_table(spark, source_dir, "run_audit"))


def stuck_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Runs with no SUCCESS or FAILED event."""
    events = read_table(spark, source_dir, "run_audit")
    agg = events.groupBy("job_id").agg(
        F.count_if(F.col("status").isin(SUCCESS, FAILED)).alias("_terminal"),
        F.min(F.struct("start_time", "job_name")).alias("_first"),
        F.count(F.lit(1)).alias("events"))
    return agg.where(F.col("_terminal") == 0).select(
        "job_id", F.col("_first.job_name").alias("job_name"),
        F.col("_first.start_time").alias("start_time"), "events")


def run_duration_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per job name: runs by final status and the mean and longest successful run in minutes."""
    final = latest_run_status(read_table(spark, source_dir, "run_audit"))
    ok = F.col("status") == F.lit(SUCCESS)
    minutes = F.when(ok, minutes_between_exact("end_time", "start_time"))
    return final.groupBy("job_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(ok).alias("succeeded"),
        F.count_if(F.col("status") == F.lit(FAILED)).alias("failed"),
        F.count_if(F.col("status") == F.lit(STARTED)).alias("unfinished"),
        F.avg(minutes).alias("avg_success_minutes"),
        F.max(minutes).alias("max_success_minutes"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

RUN_AUDIT_LOG_SQL = f"""
SELECT job_id, job_name, start_time, end_time, status, error_message FROM ({_final()}) WHERE rk = 1
"""

STUCK_RUNS_SQL = """
SELECT job_id, arg_min(job_name, (start_time, job_name)) AS job_name, min(start_time) AS start_time,
       CAST(count(*) AS BIGINT) AS events
FROM run_audit GROUP BY job_id
HAVING count(*) FILTER (WHERE status IN ('SUCCESS', 'FAILED')) = 0
"""

RUN_DURATION_STATS_SQL = f"""
WITH f AS (SELECT * FROM ({_final()}) WHERE rk = 1)
SELECT job_name, CAST(count(*) AS BIGINT) AS runs,
       CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE status = 'FAILED') AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE status = 'STARTED') AS BIGINT) AS unfinished,
       avg(epoch_us(end_time - start_time) / 60000000.0) FILTER (WHERE status = 'SUCCESS') AS avg_success_minutes,
       max(epoch_us(end_time - start_time) / 60000000.0) FILTER (WHERE status = 'SUCCESS') AS max_success_minutes
FROM f GROUP BY job_name
"""
