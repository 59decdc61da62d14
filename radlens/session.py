"""Session helpers and the shared working folder used by jobs that write tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import SparkSession

# Settings a production job wants regardless of cluster size: adaptive execution
# re-plans joins and partition counts from runtime statistics, splits skewed
# shuffle partitions, and Arrow speeds up the few pandas UDFs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # split a hot key's join partition even when that costs an extra shuffle later
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "radlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with :data:`RECOMMENDED_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Jobs keep their tables, streaming checkpoints and lineage cuts below it. The
    folder must be set on the session (``spark.checkpoint.dir`` or
    ``SparkContext.setCheckpointDir``); a machine-local temporary folder would
    not survive the loss of an executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir on the session")
    return root.rstrip("/")


def source_name(source_dir: str) -> str:
    """The input path as a key: a URI as it is, a plain path made absolute."""
    return source_dir.rstrip("/") if "://" in source_dir else os.path.abspath(source_dir)


def job_folder(spark: SparkSession, job: str, source_dir: str, **parameters: object) -> str:
    """Stable folder for one job's tables over one input folder.

    The folder is keyed by the input path and the parameters that change the
    result, so that different runs never mix, and a rerun finds its earlier state.
    """
    key = source_name(source_dir) + "".join(f"|{k}={v}" for k, v in sorted(parameters.items()))
    digest = hashlib.sha1(key.encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/radlens/{job}/{digest}"


def new_run(folder: str) -> str:
    """A new path below ``folder`` for the result of one run."""
    return f"{folder}/run-{uuid.uuid4().hex}"


def run_folder(spark: SparkSession, job: str, source_dir: str) -> str:
    """A new folder for one run of a job; results of earlier runs stay readable."""
    return new_run(job_folder(spark, job, source_dir))
