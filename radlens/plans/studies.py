"""Study-level jobs: report fields, per-patient sequences, ages and score profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlens.functions.dates import age_in_years
from radlens.functions.modality import normalize_modality
from radlens.functions.text import CRITICAL_TERMS, mentions_any, with_previous, words
from radlens.functions.xml import parse_report, report_fields_lenient
from radlens.operators import filters, sequences
from radlens.operators.parallelism import salted_join, spread_rows
from radlens.operators.typed import type_patients, type_studies
from radlens.plans.sql_fragments import iso_date as _d, modality_group as _group
from radlens.session import run_folder
from radlens.sources.readers import read_table, read_tables

HISTORY_COLUMNS = ["study_id", "patient_id", "modality", "study_date", "quality_score",
                   "report_title", "impression", "days_since_last"]


def build_study_history(studies: DataFrame, min_quality: int = 0) -> DataFrame:
    """Qualifying studies with strict report fields and the gap to the previous one."""
    qualifying = type_studies(spread_rows(filters.quality_filter(studies, min_quality)))
    parsed = qualifying.withColumn("_report", parse_report("report_xml"))
    with_fields = parsed.select(
        "study_id", "patient_id", "modality", "study_date", "quality_score",
        F.col("_report.report_title").alias("report_title"),
        F.col("_report.impression").alias("impression"))
    return sequences.days_since_previous(with_fields).select(*HISTORY_COLUMNS)


def study_history(spark: SparkSession, source_dir: str, min_quality: int = 0,
                  output_dir: str | None = None) -> DataFrame:
    """Per qualifying study: strict report title and impression and days since the previous study.

    Written as a table of its own per run, or to the new folder ``output_dir``; returns the written table.
    """
    out = output_dir or run_folder(spark, "study_history", source_dir)
    build_study_history(read_table(spark, source_dir, "studies"), min_quality) \
        .write.parquet(out)
    return spark.read.parquet(out)


def days_since_last_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every study with the days since the same patient's previous study (no quality filter)."""
    studies = type_studies(read_table(spark, source_dir, "studies")
                           .select("study_id", "patient_id", "study_date"))
    return sequences.days_since_previous(studies)


def extract_report_fields(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lenient extraction in the JVM with ``from_xml``."""
    studies = spread_rows(read_table(spark, source_dir, "studies").select("study_id", "report_xml"))
    fields = report_fields_lenient("report_xml")
    return studies.select("study_id", fields.report_title.alias("report_title"),
                          fields.impression.alias("impression"))


def extract_report_fields_exact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict extraction, as a standard XML parser's element text."""
    studies = spread_rows(read_table(spark, source_dir, "studies").select("study_id", "report_xml"))
    parsed = studies.withColumn("_r", parse_report("report_xml"))
    return parsed.select("study_id", F.col("_r.report_title").alias("report_title"),
                         F.col("_r.impression").alias("impression"))


def xml_parse_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalized modality: unusable reports (unparseable, missing title or impression)."""
    studies = spread_rows(read_table(spark, source_dir, "studies").select("modality", "report_xml"))
    parsed = studies.select(normalize_modality("modality").alias("modality"),
                            parse_report("report_xml").alias("r"))
    ok = F.col("r.well_formed")
    return parsed.groupBy("modality").agg(
        F.count(F.lit(1)).alias("studies"),
        F.count_if(~ok).alias("unparseable"),
        F.count_if(ok & ~F.array_contains("r.child_tags", "Title")).alias("missing_title"),
        F.count_if(ok & ~F.array_contains("r.child_tags", "Impression")).alias("missing_impression"))


def xml_tag_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Element names directly under the root of well-formed reports."""
    studies = spread_rows(read_table(spark, source_dir, "studies").select("report_xml"))
    # a malformed report has no tags, so exploding them drops it without a filter,
    # which would be pushed below the parser and parse every report twice
    parsed = studies.select(parse_report("report_xml").alias("r")) \
        .select("r.root_tag", F.array_sort("r.child_tags").alias("tags"))
    per_tag = parsed.select("root_tag", F.inline(with_previous("tags")))
    return per_tag.groupBy("root_tag", F.col("value").alias("child_tag")).agg(
        F.count_if(~F.col("value").eqNullSafe(F.col("previous"))).alias("documents"),
        F.count(F.lit(1)).alias("occurrences"))


def impression_keyword_flags(spark: SparkSession, source_dir: str, terms=CRITICAL_TERMS) -> DataFrame:
    """Each study's strict impression and whether it names a critical-finding term."""
    studies = spread_rows(read_table(spark, source_dir, "studies").select("study_id", "report_xml"))
    impression = parse_report("report_xml").impression
    return studies.select("study_id", impression.alias("impression")) \
        .withColumn("has_critical_term", mentions_any("impression", terms))


def impression_term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word frequencies over strict impressions.

    A report's words are sorted, so a word that differs from the one before it is
    the report's first of its kind. One aggregate, combined map-side, counts both
    the occurrences and the reports.
    """
    studies = spread_rows(read_table(spark, source_dir, "studies").select("report_xml"))
    found = studies.select(F.array_sort(words(parse_report("report_xml").impression)).alias("words"))
    return found.select(F.inline(with_previous("words"))).groupBy(F.col("value").alias("word")).agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_if(~F.col("value").eqNullSafe(F.col("previous"))).alias("studies"))


def patient_age_at_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """Completed years of age at each dated study, per matching register row."""
    studies, patients = read_tables(spark, source_dir, "studies", "patients")
    dated = type_studies(studies.select("study_id", "patient_id", "study_date")) \
        .where(F.col("study_date").isNotNull())
    births = type_patients(patients.select("patient_id", "dob")).where(F.col("dob").isNotNull())
    # the scanner phantom holds a tenth of all studies under one patient id
    return salted_join(dated, births, "patient_id", "study_id").select(
        "study_id", "patient_id", "study_date", "dob",
        age_in_years("dob", "study_date").alias("age_years"))


def age_band_modality_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Studies and distinct patients per age band and normalized modality.

    The birth date is reduced to one row per patient first (earliest valid
    date) and studies to counts per (patient, day, modality group), so the join
    never multiplies studies and never meets a hot patient's raw rows.
    """
    studies, patients = read_tables(spark, source_dir, "studies", "patients")
    births = (type_patients(patients.select("patient_id", "dob"))
              .groupBy("patient_id").agg(F.min("dob").alias("dob"))
              .where(F.col("dob").isNotNull()))
    dated = (type_studies(studies.select("patient_id", "modality", "study_date"))
             .where(F.col("study_date").isNotNull())
             .groupBy("patient_id", "study_date", normalize_modality("modality").alias("modality"))
             .agg(F.count(F.lit(1)).alias("n")))
    age = age_in_years("dob", "study_date")
    band = (F.when(age < 0, "invalid").when(age <= 17, "0-17").when(age <= 39, "18-39")
            .when(age <= 64, "40-64").otherwise("65+"))
    joined = dated.join(births, "patient_id", "inner").select(band.alias("age_band"), "modality", "patient_id", "n")
    return joined.groupBy("age_band", "modality").agg(
        F.sum("n").cast("long").alias("studies"), F.countDistinct("patient_id").alias("patients"))


def repeat_imaging_30d(spark: SparkSession, source_dir: str, window_days: int = 30) -> DataFrame:
    """Studies repeating a patient's normalized modality 1 to ``window_days`` days later.

    The prior date comes from distinct (patient, modality, date) days, so the
    window never holds a hot patient's raw rows.
    """
    studies = type_studies(read_table(spark, source_dir, "studies")
                           .select("study_id", "patient_id", "modality", "study_date"))
    dated = studies.where(F.col("study_date").isNotNull()) \
        .withColumn("modality", normalize_modality("modality"))
    days = sequences.distinct_days(dated, ["patient_id", "modality"], "study_date")
    joined = dated.join(days, ["patient_id", "modality", "study_date"], "inner")
    gap = F.datediff("study_date", "_prev_date")
    return (joined.withColumn("days_since_prior", gap)
            .where(F.col("days_since_prior").between(1, window_days))
            .select("study_id", "patient_id", "modality", "study_date", "days_since_prior"))


def imaging_episodes(spark: SparkSession, source_dir: str, max_gap_days: int = 30) -> DataFrame:
    """Per patient, episodes of imaging separated by more than ``max_gap_days`` without a study.

    Rows are first counted per (patient, day, modality), a map-side-combined
    aggregate, so the episode numbering and the join back only ever see a few
    rows per patient-day, however many studies a scanner phantom has that day.
    """
    studies = type_studies(read_table(spark, source_dir, "studies")
                           .select("patient_id", "modality", "study_date"))
    per_day = (studies.where(F.col("study_date").isNotNull())
               .groupBy("patient_id", "study_date", "modality").agg(F.count(F.lit(1)).alias("n")))
    days = sequences.episode_days(per_day, max_gap_days=max_gap_days)
    tagged = per_day.join(days, ["patient_id", "study_date"], "inner")
    return tagged.groupBy("patient_id", "episode_no").agg(
        F.min("study_date").alias("start_date"), F.max("study_date").alias("end_date"),
        F.sum("n").cast("long").alias("studies"), F.countDistinct("modality").alias("modalities"))


def study_gap_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Imaging frequency per patient from per-day counts (bounded by the calendar)."""
    studies = type_studies(read_table(spark, source_dir, "studies").select("patient_id", "study_date"))
    per_day = (studies.where(F.col("study_date").isNotNull())
               .groupBy("patient_id", "study_date").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("patient_id").orderBy("study_date")
    gaps = per_day.withColumn("gap", F.datediff("study_date", F.lag("study_date").over(w)))
    stats = gaps.groupBy("patient_id").agg(
        F.sum("n").alias("dated_studies"),
        F.datediff(F.max("study_date"), F.min("study_date")).alias("span_days"),
        F.coalesce(F.max("gap"), F.lit(0)).alias("max_gap_days"))
    return (stats.where(F.col("dated_studies") >= 2)
            .withColumn("mean_gap_days", F.col("span_days") / (F.col("dated_studies") - 1))
            .select("patient_id", "dated_studies", "span_days", "mean_gap_days", "max_gap_days"))


def first_last_study(spark: SparkSession, source_dir: str) -> DataFrame:
    """First and latest dated study per patient with pure aggregates (no window)."""
    studies = type_studies(read_table(spark, source_dir, "studies")
                           .select("study_id", "patient_id", "study_date"))
    dated = studies.where(F.col("study_date").isNotNull())
    agg = dated.groupBy("patient_id").agg(
        F.min(F.struct("study_date", "study_id")).alias("first"),
        F.max(F.struct("study_date", "study_id")).alias("last"),
        F.count(F.lit(1)).alias("dated_studies"))
    return agg.select("patient_id",
                      F.col("first.study_date").alias("first_date"),
                      F.col("first.study_id").alias("first_study_id"),
                      F.col("last.study_date").alias("last_date"),
                      F.col("last.study_id").alias("last_study_id"),
                      "dated_studies")


def quality_score_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Studies per modality group and quality bucket of ten (100 alone, -1 out of range)."""
    studies = read_table(spark, source_dir, "studies").select("modality", "quality_score")
    score = F.col("quality_score")
    bucket = (F.when(score.isNull(), F.lit(None).cast("int"))
              .when(score.between(0, 100), (F.floor(score / 10) * 10).cast("int"))
              .otherwise(F.lit(-1)))
    return studies.select(normalize_modality("modality").alias("modality"), bucket.alias("bucket")) \
        .groupBy("modality", "bucket").agg(F.count(F.lit(1)).alias("studies"))


def quality_outliers_by_modality(spark: SparkSession, source_dir: str, z_limit: float = 3.0) -> DataFrame:
    """Scores more than ``z_limit`` population deviations from their modality's mean.

    Mean and deviation come from a five-row aggregate that is joined back; the
    join is on the normalized modality, whose handful of values the planner
    broadcasts once the aggregate is measured.
    """
    studies = read_table(spark, source_dir, "studies").select("study_id", "modality", "quality_score")
    scored = studies.where(F.col("quality_score").isNotNull()) \
        .withColumn("modality", normalize_modality("modality"))
    stats = scored.groupBy("modality").agg(F.avg("quality_score").alias("_mean"),
                                           F.stddev_pop("quality_score").alias("_sd"))
    z = (F.col("quality_score") - F.col("_mean")) / F.col("_sd")
    return (scored.join(F.broadcast(stats), "modality", "inner")
            .where(F.col("_sd") > 0).withColumn("z", z)
            .where(F.abs(F.col("z")) > F.lit(z_limit))
            .select("study_id", "modality", "quality_score", "z"))


def study_order_match(spark: SparkSession, source_dir: str, days_before: int = 3) -> DataFrame:
    """Orders of the same patient and normalized modality placed 0..``days_before`` days before a study.

    An equi-join on (patient, modality, study date) instead of a range join:
    each order is expanded to the ``days_before + 1`` study dates it can
    precede. The order side is expanded rather than the study side, so a
    scanner phantom's many studies are never multiplied.
    """
    studies, orders = read_tables(spark, source_dir, "studies", "exam_orders")
    dated = (type_studies(studies.select("study_id", "patient_id", "modality", "study_date"))
             .where(F.col("study_date").isNotNull())
             .withColumn("modality", normalize_modality("modality")))
    candidates = (orders.where(F.col("order_datetime").isNotNull())
                  .select("order_id", "patient_id", normalize_modality("modality").alias("modality"),
                          F.to_date("order_datetime").alias("order_date"))
                  .withColumn("days_before", F.explode(F.sequence(F.lit(0), F.lit(days_before))))
                  .withColumn("study_date", F.date_add("order_date", F.col("days_before"))))
    return dated.join(candidates, ["patient_id", "modality", "study_date"], "inner") \
        .select("study_id", "order_id", "patient_id", "modality", F.col("days_before").cast("int"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_DATED = f"SELECT *, {_d('study_date')} AS d FROM studies"

DAYS_SINCE_LAST_STUDY_SQL = f"""
SELECT study_id, patient_id, d AS study_date,
       CAST(d - lag(d) OVER (PARTITION BY patient_id ORDER BY d NULLS FIRST, study_id) AS INTEGER)
         AS days_since_last
FROM ({_DATED})
"""

PATIENT_AGE_AT_STUDY_SQL = f"""
SELECT s.study_id, s.patient_id, s.d AS study_date, p.b AS dob,
       CAST(year(s.d) - year(p.b)
            - CASE WHEN month(s.d) * 100 + day(s.d) < month(p.b) * 100 + day(p.b) THEN 1 ELSE 0 END AS INTEGER)
         AS age_years
FROM ({_DATED}) s JOIN (SELECT patient_id, {_d('dob')} AS b FROM patients) p ON s.patient_id = p.patient_id
WHERE s.d IS NOT NULL AND p.b IS NOT NULL
"""

AGE_BAND_MODALITY_COUNTS_SQL = f"""
WITH b AS (SELECT patient_id, min({_d('dob')}) AS b FROM patients GROUP BY patient_id HAVING min({_d('dob')}) IS NOT NULL),
a AS (SELECT s.patient_id, {_group('s.modality')} AS modality,
             year(s.d) - year(b.b) - CASE WHEN month(s.d) * 100 + day(s.d) < month(b.b) * 100 + day(b.b)
                                          THEN 1 ELSE 0 END AS age
      FROM ({_DATED}) s JOIN b ON s.patient_id = b.patient_id WHERE s.d IS NOT NULL)
SELECT CASE WHEN age < 0 THEN 'invalid' WHEN age <= 17 THEN '0-17' WHEN age <= 39 THEN '18-39'
            WHEN age <= 64 THEN '40-64' ELSE '65+' END AS age_band,
       modality, CAST(count(*) AS BIGINT) AS studies, CAST(count(DISTINCT patient_id) AS BIGINT) AS patients
FROM a GROUP BY ALL
"""

REPEAT_IMAGING_30D_SQL = f"""
WITH s AS (SELECT study_id, patient_id, {_group('modality')} AS modality, d FROM ({_DATED}) WHERE d IS NOT NULL),
days AS (SELECT DISTINCT patient_id, modality, d FROM s),
prev AS (SELECT *, lag(d) OVER (PARTITION BY patient_id, modality ORDER BY d) AS p FROM days)
SELECT s.study_id, s.patient_id, s.modality, s.d AS study_date, CAST(s.d - prev.p AS INTEGER) AS days_since_prior
FROM s JOIN prev USING (patient_id, modality, d)
WHERE s.d - prev.p BETWEEN 1 AND 30
"""

IMAGING_EPISODES_SQL = f"""
WITH s AS (SELECT patient_id, modality, d FROM ({_DATED}) WHERE d IS NOT NULL),
days AS (SELECT DISTINCT patient_id, d FROM s),
flag AS (SELECT *, CASE WHEN lag(d) OVER w IS NULL OR d - lag(d) OVER w > 30 THEN 1 ELSE 0 END AS nf
         FROM days WINDOW w AS (PARTITION BY patient_id ORDER BY d)),
ep AS (SELECT patient_id, d, CAST(sum(nf) OVER (PARTITION BY patient_id ORDER BY d) AS INTEGER) AS episode_no FROM flag)
SELECT patient_id, episode_no, min(d) AS start_date, max(d) AS end_date, CAST(count(*) AS BIGINT) AS studies,
       CAST(count(DISTINCT modality) AS BIGINT) AS modalities
FROM s JOIN ep USING (patient_id, d) GROUP BY patient_id, episode_no
"""

STUDY_GAP_STATS_SQL = f"""
WITH s AS (SELECT patient_id, d FROM ({_DATED}) WHERE d IS NOT NULL),
g AS (SELECT patient_id, d, d - lag(d) OVER (PARTITION BY patient_id ORDER BY d) AS gap FROM s)
SELECT patient_id, CAST(count(*) AS BIGINT) AS dated_studies, CAST(max(d) - min(d) AS INTEGER) AS span_days,
       (max(d) - min(d)) / (count(*) - 1) AS mean_gap_days, CAST(coalesce(max(gap), 0) AS INTEGER) AS max_gap_days
FROM g GROUP BY patient_id HAVING count(*) >= 2
"""

FIRST_LAST_STUDY_SQL = f"""
WITH s AS (SELECT patient_id, study_id, d FROM ({_DATED}) WHERE d IS NOT NULL),
m AS (SELECT patient_id, min(d) AS first_date, max(d) AS last_date, CAST(count(*) AS BIGINT) AS dated_studies
      FROM s GROUP BY patient_id)
SELECT m.patient_id, m.first_date,
       (SELECT min(study_id) FROM s WHERE s.patient_id = m.patient_id AND s.d = m.first_date) AS first_study_id,
       m.last_date,
       (SELECT max(study_id) FROM s WHERE s.patient_id = m.patient_id AND s.d = m.last_date) AS last_study_id,
       m.dated_studies
FROM m
"""

QUALITY_SCORE_HISTOGRAM_SQL = f"""
SELECT {_group('modality')} AS modality,
       CASE WHEN quality_score IS NULL THEN NULL
            WHEN quality_score BETWEEN 0 AND 100 THEN CAST(floor(quality_score / 10) * 10 AS INTEGER)
            ELSE -1 END AS bucket,
       CAST(count(*) AS BIGINT) AS studies
FROM studies GROUP BY ALL
"""

QUALITY_OUTLIERS_BY_MODALITY_SQL = f"""
WITH s AS (SELECT study_id, {_group('modality')} AS modality, quality_score FROM studies
           WHERE quality_score IS NOT NULL),
st AS (SELECT modality, avg(quality_score) AS m, stddev_pop(quality_score) AS sd FROM s GROUP BY modality)
SELECT s.study_id, s.modality, s.quality_score, (s.quality_score - st.m) / st.sd AS z
FROM s JOIN st USING (modality)
WHERE st.sd > 0 AND abs((s.quality_score - st.m) / st.sd) > 3
"""

STUDY_ORDER_MATCH_SQL = f"""
SELECT s.study_id, o.order_id, s.patient_id, {_group('s.modality')} AS modality,
       CAST(s.d - CAST(o.order_datetime AS DATE) AS INTEGER) AS days_before
FROM ({_DATED}) s JOIN exam_orders o
  ON s.patient_id = o.patient_id AND {_group('s.modality')} = {_group('o.modality')}
WHERE s.d IS NOT NULL AND o.order_datetime IS NOT NULL
  AND s.d - CAST(o.order_datetime AS DATE) BETWEEN 0 AND 3
"""
