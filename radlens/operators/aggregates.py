"""Grouped measures over report-order pairs and studies.

Every measure here is an algebraic aggregate (count, sum, min, max), so Spark
combines partial results map-side before the shuffle: a hot key such as the
main campus or the QA phantom shrinks to one partial row per input partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def turnaround_measures(minutes: str = "turnaround_minutes",
                        flag: str = "critical_finding_flag") -> list[Column]:
    """total_studies, the exact minute sum and critical_findings for one ``agg``."""
    return [
        F.count(F.lit(1)).alias("total_studies"),
        F.sum(minutes).alias("_minutes_sum"),
        F.count_if(F.col(flag)).alias("critical_findings"),
    ]


def finish_turnaround(df: DataFrame) -> DataFrame:
    """Turns the exact minute sum into ``avg_turnaround_hrs``.

    Summing whole minutes and dividing once keeps the mean independent of how
    rows were partitioned.
    """
    return (df.withColumn("avg_turnaround_hrs",
                          F.col("_minutes_sum") / (F.col("total_studies") * F.lit(60.0)))
            .drop("_minutes_sum"))


def summarize_pairs(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys``: total_studies, avg_turnaround_hrs, critical_findings."""
    return finish_turnaround(pairs.groupBy(*keys).agg(*turnaround_measures()))


def latest_by_modality(typed_studies: DataFrame, codes=("CT", "MRI", "XRAY"),
                       key: str | list[str] = "patient_id") -> DataFrame:
    """Per ``key``: latest study date per listed raw code, plus the study count.

    Conditional maxima in one aggregate, so the pivot and the count share a
    single partial/final aggregation and a single shuffle.
    """
    measures = [F.max(F.when(F.col("modality") == F.lit(code), F.col("study_date")))
                .alias(f"last_{code.lower()}") for code in codes]
    return typed_studies.groupBy(key).agg(*measures, F.count(F.lit(1)).alias("total_studies"))
