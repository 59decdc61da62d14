"""The patient imaging timeline and its building blocks.

Per patient: the latest CT, MRI and XRAY study dates and the number of studies
at or above a quality threshold, with demographics. The plan is one filtered
scan, one aggregate (partial, then final, on ``patient_id``) and one join with
the patient register. Report text and gaps are not needed, so nothing parses
XML or sorts studies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.operators import aggregates, filters
from radlens.operators.typed import type_patients, type_studies
from radlens.plans.sql_fragments import iso_date as _d
from radlens.session import run_folder
from radlens.sources.readers import read_table, read_tables

TIMELINE_COLUMNS = ["patient_id", "name", "dob", "gender",
                    "last_ct", "last_mri", "last_xray", "total_studies"]


def build_timeline(studies: DataFrame, patients: DataFrame, min_quality: int = 0) -> DataFrame:
    """Lazy timeline over raw studies and patients.

    The quality filter runs first, so rejected studies affect neither dates nor
    counts. Modalities are matched exactly (``XR`` counts only in the total).
    Aggregating before the join keeps the join at one row per patient; an
    inner join drops patients unknown on either side and keeps both rows of a
    patient registered twice.
    """
    qualifying = type_studies(filters.quality_filter(
        studies.select("patient_id", "modality", "study_date", "quality_score"), min_quality))
    per_patient = aggregates.latest_by_modality(qualifying)
    return per_patient.join(type_patients(patients), "patient_id", "inner").select(*TIMELINE_COLUMNS)


def patient_timeline(spark: SparkSession, source_dir: str, min_quality: int = 0,
                     output_dir: str | None = None) -> DataFrame:
    """Per patient: latest CT, MRI and XRAY dates and qualifying study count, with demographics.

    Written as a table of its own per run, or to the new folder ``output_dir``; returns the written table.
    """
    studies, patients = read_tables(spark, source_dir, "studies", "patients")
    out = output_dir or run_folder(spark, "patient_timeline", source_dir)
    build_timeline(studies, patients, min_quality).write.parquet(out)
    return spark.read.parquet(out)


def quality_filter(spark: SparkSession, source_dir: str, min_quality: int = 0) -> DataFrame:
    """Studies at or above ``min_quality``; NULL scores never pass."""
    return filters.quality_filter(read_table(spark, source_dir, "studies"), min_quality)


def latest_study_by_modality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the latest CT, MRI and XRAY study date (exact codes, no quality filter)."""
    studies = read_table(spark, source_dir, "studies").select("patient_id", "modality", "study_date")
    return aggregates.latest_by_modality(type_studies(studies)) \
        .select("patient_id", "last_ct", "last_mri", "last_xray")


def studies_per_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, the number of study rows of any modality."""
    studies = read_table(spark, source_dir, "studies")
    return studies.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_studies"))


def join_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-patient study counts with demographics; patients known on both sides only."""
    studies, patients = read_tables(spark, source_dir, "studies", "patients")
    counts = studies.groupBy("patient_id").agg(F.count(F.lit(1)).alias("total_studies"))
    return counts.join(type_patients(patients), "patient_id", "inner") \
        .select("patient_id", "name", "dob", "gender", "total_studies")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TIMELINE_SQL = f"""
WITH s AS (
  SELECT patient_id, modality, {_d('study_date')} AS d FROM studies WHERE quality_score >= 0),
agg AS (
  SELECT patient_id,
         max(CASE WHEN modality = 'CT' THEN d END) AS last_ct,
         max(CASE WHEN modality = 'MRI' THEN d END) AS last_mri,
         max(CASE WHEN modality = 'XRAY' THEN d END) AS last_xray,
         CAST(count(*) AS BIGINT) AS total_studies
  FROM s GROUP BY patient_id)
SELECT a.patient_id, p.name, {_d('p.dob')} AS dob, p.gender, a.last_ct, a.last_mri, a.last_xray, a.total_studies
FROM agg a JOIN patients p ON a.patient_id = p.patient_id
"""

QUALITY_FILTER_SQL = "SELECT * FROM studies WHERE quality_score >= 0"

LATEST_STUDY_BY_MODALITY_SQL = f"""
SELECT patient_id,
       max(CASE WHEN modality = 'CT' THEN {_d('study_date')} END) AS last_ct,
       max(CASE WHEN modality = 'MRI' THEN {_d('study_date')} END) AS last_mri,
       max(CASE WHEN modality = 'XRAY' THEN {_d('study_date')} END) AS last_xray
FROM studies GROUP BY patient_id
"""

STUDIES_PER_PATIENT_SQL = """
SELECT patient_id, CAST(count(*) AS BIGINT) AS total_studies FROM studies GROUP BY patient_id
"""

JOIN_PATIENTS_SQL = f"""
SELECT c.patient_id, p.name, {_d('p.dob')} AS dob, p.gender, c.total_studies
FROM (SELECT patient_id, CAST(count(*) AS BIGINT) AS total_studies FROM studies GROUP BY patient_id) c
JOIN patients p ON c.patient_id = p.patient_id
"""
