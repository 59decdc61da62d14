"""Typing of the raw feeds: date strings become DATE columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlens.functions.dates import parse_iso_date

STUDY_COLUMNS = ["study_id", "patient_id", "modality", "study_date", "quality_score", "report_xml"]


def type_studies(studies: DataFrame) -> DataFrame:
    """Studies with ``study_date`` as DATE (NULL when missing or invalid)."""
    return studies.withColumn("study_date", parse_iso_date("study_date"))


def type_patients(patients: DataFrame) -> DataFrame:
    """Patients with ``dob`` as DATE (NULL when missing or invalid)."""
    return patients.withColumn("dob", parse_iso_date("dob"))


def with_study_month(typed_studies: DataFrame) -> DataFrame:
    """Adds ``study_month`` as ``YYYY-MM`` (NULL for undated studies)."""
    return typed_studies.withColumn("study_month", F.date_format("study_date", "yyyy-MM"))
