"""Keeping the patient timeline current from monthly batches of studies.

A batch is a calendar month of study dates; undated studies form a last one. For
every batch the job keeps partial results, one row per patient, and a
fingerprint of the studies behind them. A run recomputes only the batches whose
fingerprint changed: new months, months with late or withdrawn studies, and all
of them under another quality threshold. The timeline is then rolled up from the
partial results, which hold at most one row per patient and month.

Batches are recorded as applied after their rows are written. Applying one again
changes nothing, and a stopped run resumes with the first batch not yet applied.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radlens.operators import aggregates, filters
from radlens.operators.typed import type_patients, type_studies
from radlens.plans.timeline import TIMELINE_COLUMNS
from radlens.session import job_folder, new_run
from radlens.sinks.slices import current_rows, current_slices, replace_slices
from radlens.sources.readers import read_table

BATCH = "batch"
UNDATED_BATCH = "undated"  # sorts after every month
NO_STUDIES = "0"
LAST_DATES = ["last_ct", "last_mri", "last_xray"]
PARTIAL = T.StructType([T.StructField("patient_id", T.LongType()),
                        *[T.StructField(c, T.DateType()) for c in LAST_DATES],
                        T.StructField("total_studies", T.LongType())])


def batched_studies(studies: DataFrame, min_quality: int = 0) -> DataFrame:
    """Qualifying studies with the batch that they belong to."""
    typed = type_studies(filters.quality_filter(
        studies.select("patient_id", "modality", "study_date", "quality_score"), min_quality))
    return typed.withColumn(BATCH, F.coalesce(F.date_format("study_date", "yyyy-MM"), F.lit(UNDATED_BATCH)))


def batch_fingerprints(batched: DataFrame) -> dict[str, str]:
    """Per batch, the number of studies and the sum of their hashes, whatever their order."""
    hashed = F.xxhash64("patient_id", "modality", "study_date").cast("decimal(20,0)")
    prints = batched.groupBy(BATCH).agg(
        F.concat_ws(":", F.count(F.lit(1)), F.sum(hashed)).alias("fingerprint"))
    return {r[BATCH]: r.fingerprint for r in prints.collect()}  # one row per month


def changed_batches(current: dict[str, str], applied: dict[str, str | None]) -> dict[str, str]:
    """Batches to apply, in order, with their fingerprints; emptied ones included."""
    wanted = {batch: current.get(batch, NO_STUDIES) for batch in sorted({*current, *applied})}
    return {batch: mark for batch, mark in wanted.items() if applied.get(batch) != mark}


def incremental_timeline_upsert(spark: SparkSession, source_dir: str, output_dir: str | None = None,
                                min_quality: int = 0, max_batches: int | None = None) -> DataFrame:
    """Apply every new or changed monthly batch; returns the timeline table.

    ``max_batches`` bounds the batches applied by this call; the next call
    applies the rest.
    """
    out = output_dir or job_folder(spark, "incremental_timeline_upsert", source_dir, min_quality=min_quality)
    partials = f"{out}/batches"
    batched = batched_studies(read_table(spark, source_dir, "studies"), min_quality)
    applied = {batch: mark for batch, (_, mark) in current_slices(spark, partials).items()}
    pending = dict(list(changed_batches(batch_fingerprints(batched), applied).items())[:max_batches])
    if pending:
        rows = aggregates.latest_by_modality(batched.where(F.col(BATCH).isin(list(pending))), key=[BATCH, "patient_id"])
        replace_slices(rows, partials, BATCH, pending)
    per_patient = current_rows(spark, partials, PARTIAL, BATCH).groupBy("patient_id").agg(
        *[F.max(c).alias(c) for c in LAST_DATES], F.sum("total_studies").alias("total_studies"))
    timeline = per_patient.join(type_patients(read_table(spark, source_dir, "patients")), "patient_id", "inner")
    written = new_run(f"{out}/timeline")
    timeline.select(*TIMELINE_COLUMNS).write.parquet(written)
    return spark.read.parquet(written)
