"""Sequences of examinations that many patients go through."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from radlens.functions.dates import parse_iso_date
from radlens.functions.modality import normalize_modality
from radlens.plans.sql_fragments import iso_date as _d, modality_group as _group
from radlens.sources.readers import read_table

ARROW = " > "


def imaging_pathways(spark: SparkSession, source_dir: str, min_share: float = 0.05, max_length: int = 4) -> DataFrame:
    """Sequences of 2 to ``max_length`` modality groups on increasing dates that at least ``min_share`` of all patients follow.

    Sequences grow by one modality a step. For each patient and sequence only the
    earliest date at which it can end is kept, and only sequences that enough
    patients follow grow on, since a longer one can't have more patients.
    """
    days = (read_table(spark, source_dir, "studies")
            .select("patient_id", parse_iso_date("study_date").alias("day"), normalize_modality("modality").alias("modality"))
            .where("day IS NOT NULL").distinct().checkpoint())
    patients = days.select("patient_id").distinct().count()
    reached = days.groupBy("patient_id", F.col("modality").alias("pathway")).agg(F.min("day").alias("ended"))
    found = None
    for _ in range(2, max_length + 1):
        longer = F.concat_ws(ARROW, "pathway", "modality")
        grown = (reached.join(days, "patient_id").where("day > ended")
                 .groupBy("patient_id", longer.alias("pathway")).agg(F.min("day").alias("ended")).checkpoint())
        common = grown.groupBy("pathway").agg(F.count(F.lit(1)).alias("patients")).where(F.col("patients") >= min_share * patients)
        found = common if found is None else found.unionByName(common)
        reached = grown.join(common.select("pathway"), "pathway")
    return found.withColumn("share", F.col("patients") / F.lit(float(patients)))


# ---------------------------------------------------------------- reference SQL (DuckDB)

IMAGING_PATHWAYS_SQL = f"""
WITH days AS (SELECT DISTINCT patient_id, {_d('study_date')} AS day, {_group('modality')} AS modality FROM studies WHERE {_d('study_date')} IS NOT NULL),
     one AS (SELECT patient_id, modality AS pathway, min(day) AS ended FROM days GROUP BY ALL),
     two AS (SELECT patient_id, pathway || ' > ' || modality AS pathway, min(day) AS ended FROM one JOIN days USING (patient_id) WHERE day > ended GROUP BY ALL),
     three AS (SELECT patient_id, pathway || ' > ' || modality AS pathway, min(day) AS ended FROM two JOIN days USING (patient_id) WHERE day > ended GROUP BY ALL),
     four AS (SELECT patient_id, pathway || ' > ' || modality AS pathway, min(day) AS ended FROM three JOIN days USING (patient_id) WHERE day > ended GROUP BY ALL)
SELECT pathway, count(*) AS patients, count(*) / (SELECT count(DISTINCT patient_id) FROM days) AS share
FROM (SELECT * FROM two UNION ALL SELECT * FROM three UNION ALL SELECT * FROM four) GROUP BY pathway
HAVING count(*) >= 0.05 * (SELECT count(DISTINCT patient_id) FROM days)
"""
