"""Following studies through the department: scanner log, orders, reports, notices and recalls."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radlens.functions.dates import age_in_years, parse_iso_date, wall_clock_micros
from radlens.functions.modality import normalize_modality
from radlens.functions.xml import parse_report
from radlens.operators.parallelism import salted_join, spread_rows
from radlens.operators.typed import type_studies
from radlens.plans.common import as_datetime
from radlens.plans.sql_fragments import iso_date as _d, modality_group as _group
from radlens.session import job_folder, run_folder
from radlens.sinks.slices import current_rows, replace_slices
from radlens.sources.readers import read_table, read_tables

WHITE_SPACE = " \t\r\n"
FOLLOW_UP_PHRASE = "short-interval review advised"
_HOUR_MICROS = 3_600_000_000


def critical_result_notification_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and modality group, hours from signing a critical report to its first acknowledgement.

    A report signed more than once counts from its earliest signing. Reports that
    nobody acknowledged, or that were never notified, are counted apart.
    """
    reports, orders, notices = read_tables(spark, source_dir, "reports", "exam_orders", "critical_notifications")
    critical = (reports.where(F.col("critical_finding_flag") & F.col("report_datetime").isNotNull())
                .groupBy("report_id", "order_id").agg(F.min("report_datetime").alias("signed")))
    placed = orders.select("order_id", "location_id", normalize_modality("modality").alias("modality")).distinct()
    answered = (notices.where(F.col("acknowledged_at").isNotNull())
                .groupBy("report_id").agg(F.min("acknowledged_at").alias("acknowledged")))
    delay = wall_clock_micros("acknowledged") - wall_clock_micros("signed")
    delays = (critical.join(placed, "order_id").join(answered, "report_id", "left")
              .select("location_id", "modality", delay.alias("delay")))
    return delays.groupBy("location_id", "modality").agg(
        F.count(F.lit(1)).alias("critical_reports"), F.count_if(F.col("delay").isNull()).alias("unacknowledged"),
        F.try_divide(F.sum("delay"), F.count("delay") * F.lit(float(_HOUR_MICROS))).alias("avg_delay_hrs"),
        (F.max("delay") / F.lit(float(_HOUR_MICROS))).alias("max_delay_hrs"))


def scanner_utilisation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct studies per scanner and hour of day, idle hours included.

    Scanners that only the log knows have no site.
    """
    scanners, acquisitions = read_tables(spark, source_dir, "scanners", "acquisitions")
    counts = (acquisitions.where(F.col("acquired_at").isNotNull())
              .groupBy("scanner_id", F.hour("acquired_at").alias("hour_of_day"))
              .agg(F.countDistinct("study_id").alias("studies")))
    known = scanners.select("scanner_id", "location_id").unionByName(
        acquisitions.select("scanner_id", F.lit(None).cast("long").alias("location_id")))
    hours = (known.where(F.col("scanner_id").isNotNull()).groupBy("scanner_id")
             .agg(F.max("location_id").alias("location_id"))
             .withColumn("hour_of_day", F.explode(F.sequence(F.lit(0), F.lit(23)))))
    return hours.join(counts, ["scanner_id", "hour_of_day"], "left").select(
        "scanner_id", "hour_of_day", "location_id", F.coalesce("studies", F.lit(0).cast("long")).alias("studies"))


def impression_section(report_text: str) -> Column:
    """Trimmed text after the first IMPRESSION: heading of a dictated report, else NULL."""
    text = F.col(report_text)
    return F.when(text.rlike("(?i)IMPRESSION:"),
                  F.btrim(F.regexp_extract(text, "(?is)IMPRESSION:(.*)", 1), F.lit(WHITE_SPACE)))


def study_report_linkage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Studies with the dictated reports of their orders, and whether both impressions say the same.

    The scanner log links a study to its orders. Letter case and white space
    don't count in the comparison.
    """
    studies, acquisitions, reports = read_tables(spark, source_dir, "studies", "acquisitions", "reports")
    links = acquisitions.where(F.col("order_id").isNotNull()).select("study_id", "order_id").distinct()
    linked = spread_rows(studies.select("study_id", "report_xml").join(links, "study_id"))
    parsed = linked.select("study_id", "order_id", parse_report("report_xml").impression.alias("study_impression"))
    dictated = reports.select("order_id", "report_id", impression_section("report_text").alias("report_impression"))

    def plain(text: str) -> Column:
        return F.regexp_replace(F.btrim(F.lower(text), F.lit(WHITE_SPACE)), "[ \t\r\n]+", " ")

    return parsed.join(dictated, "order_id").select(
        "study_id", "order_id", "report_id", "study_impression", "report_impression",
        (plain("study_impression") == plain("report_impression")).alias("same_impression"))


WORKLIST = T.StructType([T.StructField("study_id", T.StringType()), T.StructField("issue", T.StringType()),
                         T.StructField("first_acquired_at", T.TimestampNTZType())])


def build_reconciliation(acquisitions: DataFrame, studies: DataFrame, orders: DataFrame,
                         reports: DataFrame) -> DataFrame:
    """Studies that were lost, not logged, wrongly ordered or never read.

    Every table contributes what it knows of a study as flags, and one aggregate
    per study joins them up. Most scans have no order number, so only the others
    meet the orders and reports.
    """
    links = acquisitions.where(F.col("order_id").isNotNull()).select("study_id", "order_id").distinct()
    placed = orders.select("order_id", F.lit(True).alias("placed")).distinct()
    read = reports.where(F.col("report_datetime").isNotNull()).select("order_id", F.lit(True).alias("read")).distinct()
    followed = links.join(placed, "order_id", "left").join(read, "order_id", "left") \
        .select("study_id", F.lit(True).alias("ordered"), "placed", "read")
    facts = (studies.select("study_id", F.lit(True).alias("archived"))
             .unionByName(acquisitions.select("study_id", F.lit(True).alias("logged"), "acquired_at"), True)
             .unionByName(followed, True))
    flags = ["archived", "logged", "ordered", "placed", "read"]
    per_study = facts.groupBy("study_id").agg(*[F.coalesce(F.max(f), F.lit(False)).alias(f) for f in flags],
                                              F.min("acquired_at").alias("first_acquired_at"))
    issue = (F.when(~F.col("archived"), "not archived").when(~F.col("logged"), "not logged")
             .when(F.col("ordered") & ~F.col("placed"), "unknown order")
             .when(F.col("ordered") & ~F.col("read"), "unread"))
    return per_study.select("study_id", issue.alias("issue"), "first_acquired_at").where(F.col("issue").isNotNull())


def imaging_reconciliation(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """The reconciliation worklist, written as a table in which each run replaces the one before."""
    out = output_dir or job_folder(spark, "imaging_reconciliation", source_dir)
    found = build_reconciliation(*read_tables(spark, source_dir, "acquisitions", "studies", "exam_orders", "reports"))
    replace_slices(found.withColumn("worklist", F.lit("open")), out, "worklist", {"open": None})
    return current_rows(spark, out, WORKLIST, "worklist").drop("worklist")


def prior_study_prefetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every order, the patient's latest earlier study of the same modality group.

    Studies are first reduced to one per patient, group and day, and orders to
    the days asked for, so the window over a patient holds days, not studies.
    """
    orders, studies = read_tables(spark, source_dir, "exam_orders", "studies")
    group = ["patient_id", "modality"]
    asked = orders.where(F.col("order_datetime").isNotNull()).select(
        "order_id", "patient_id", normalize_modality("modality").alias("modality"),
        F.to_date("order_datetime").alias("day"))
    taken = (type_studies(studies.select("study_id", "patient_id", "modality", "study_date"))
             .where(F.col("study_date").isNotNull())
             .groupBy("patient_id", normalize_modality("modality").alias("modality"), F.col("study_date").alias("day"))
             .agg(F.max("study_id").alias("study_id")))
    days = asked.select(*group, "day").distinct().withColumn("asked", F.lit(True)).unionByName(taken, True)
    earlier = Window.partitionBy(*group).orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    study = F.when(F.col("study_id").isNotNull(), F.struct("day", "study_id"))
    priors = (days.withColumn("prior", F.max(study).over(earlier))
              .where(F.col("asked") & F.col("prior").isNotNull()).select(*group, "day", "prior"))
    return asked.join(priors, [*group, "day"]).select(
        "order_id", *group, F.col("prior.study_id").alias("prior_study_id"), F.col("prior.day").alias("prior_date"),
        F.datediff("day", "prior.day").alias("days_since_prior"))


def missed_follow_up_imaging(spark: SparkSession, source_dir: str, as_of=None, days_limit: int = 90,
                             phrase: str = FOLLOW_UP_PHRASE, output_dir: str | None = None) -> DataFrame:
    """Recall list: reports that advised a follow-up which didn't take place within ``days_limit`` days.

    Any study of the patient after the report's day counts as the follow-up.
    Written as a table of its own per run, or to the new folder ``output_dir``.
    """
    reports, orders, studies = read_tables(spark, source_dir, "reports", "exam_orders", "studies")
    last_day = as_datetime(as_of).date() - timedelta(days=days_limit)
    advised = (reports.where(F.contains(F.lower("report_text"), F.lower(F.lit(phrase))))
               .select("order_id", "report_id", F.to_date("report_datetime").alias("report_date"))
               .where(F.col("report_date") < F.lit(last_day)).distinct()
               .join(orders.select("order_id", "patient_id").distinct(), "order_id")
               .withColumn("due_date", F.date_add("report_date", days_limit)))
    imaged = type_studies(studies.select("patient_id", "study_date")).where(F.col("study_date").isNotNull()).distinct()
    a, s = advised.alias("a"), imaged.alias("s")
    in_time = (F.col("s.study_date") > F.col("a.report_date")) & (F.col("s.study_date") <= F.col("a.due_date"))
    missed = a.join(s, (F.col("a.patient_id") == F.col("s.patient_id")) & in_time, "left_anti")
    out = output_dir or run_folder(spark, "missed_follow_up_imaging", source_dir)
    missed.select("patient_id", "order_id", "report_id", "report_date", "due_date").write.parquet(out)
    return spark.read.parquet(out)


def pseudonym(salt: str, identity: str) -> Column:
    """Keyed SHA-256 of an identifier, as lower-case hex."""
    return F.sha2(F.concat(F.lit(f"{salt}|"), F.col(identity).cast("string")), 256)


def mask_names(text: str | Column, names: str) -> Column:
    """``text`` with every name of the array column ``names`` replaced in turn, whatever its case."""
    def mask(masked: Column, name: Column) -> Column:
        literal = F.concat(F.lit(r"(?iu)\Q"), F.replace(name, F.lit(r"\E"), F.lit(r"\E\\E\Q")), F.lit(r"\E"))
        return F.regexp_replace(masked, literal, F.lit("[NAME]"))
    return F.aggregate(F.coalesce(names, F.array().cast("array<string>")), F.col(text), mask)


def deidentified_study_export(spark: SparkSession, source_dir: str, salt: str = "demo",
                              output_dir: str | None = None) -> DataFrame:
    """All studies for research: keyed pseudonyms, shifted dates, capped ages, masked impressions.

    A patient's dates move 1 to 365 days back together, so gaps between studies
    stay. Pass a secret ``salt``: whoever knows it can recompute the pseudonyms.
    Written as a table of its own per run, or to the new folder ``output_dir``.
    """
    studies, patients = read_tables(spark, source_dir, "studies", "patients")
    name = F.btrim("name", F.lit(WHITE_SPACE))
    longest_first = F.reverse(F.array_sort(F.collect_set(F.when(name != "", F.struct(F.length(name), name.alias("name"))))))
    register = patients.groupBy("patient_id").agg(
        F.transform(longest_first, lambda n: n["name"]).alias("names"), F.min(parse_iso_date("dob")).alias("dob"))
    parsed = type_studies(spread_rows(studies.select("study_id", "patient_id", "modality", "study_date", "report_xml"))) \
        .withColumn("impression", parse_report("report_xml").impression).drop("report_xml")
    # the scanner phantom holds a tenth of all studies under one patient id
    known = salted_join(parsed, register, "patient_id", "study_id", "left")
    shift = F.conv(F.substring(pseudonym(f"{salt}|shift", "patient_id"), 1, 8), 16, 10).cast("long") % 365 + 1
    age = age_in_years("dob", "study_date")
    export = known.select(
        pseudonym(salt, "study_id").alias("study_key"), pseudonym(salt, "patient_id").alias("patient_key"), "modality",
        F.date_sub("study_date", shift.cast("int")).alias("shifted_date"),
        F.when(age >= 0, F.least(age, F.lit(90))).alias("age_years"),
        F.regexp_replace(mask_names("impression", "names"), "[0-9]{4}-[0-9]{2}-[0-9]{2}", "[DATE]").alias("impression"))
    out = output_dir or run_folder(spark, "deidentified_study_export", source_dir)
    export.write.parquet(out)
    return spark.read.parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CRITICAL_RESULT_NOTIFICATION_DELAY_SQL = f"""
WITH c AS (SELECT report_id, order_id, min(report_datetime) AS signed FROM reports
           WHERE critical_finding_flag AND report_datetime IS NOT NULL GROUP BY ALL),
o AS (SELECT DISTINCT order_id, location_id, {_group('modality')} AS modality FROM exam_orders),
a AS (SELECT report_id, min(acknowledged_at) AS acknowledged FROM critical_notifications GROUP BY ALL),
d AS (SELECT location_id, modality, (epoch_us(acknowledged) - epoch_us(signed)) / 3600000000.0 AS hrs
      FROM c JOIN o USING (order_id) LEFT JOIN a USING (report_id))
SELECT location_id, modality, count(*) AS critical_reports, count(*) - count(hrs) AS unacknowledged,
       avg(hrs) AS avg_delay_hrs, max(hrs) AS max_delay_hrs
FROM d GROUP BY ALL
"""

SCANNER_UTILISATION_SQL = """
WITH ids AS (SELECT scanner_id FROM scanners UNION SELECT scanner_id FROM acquisitions WHERE scanner_id IS NOT NULL),
h AS (SELECT scanner_id, CAST(hour AS INTEGER) AS hour_of_day FROM ids CROSS JOIN range(24) r(hour))
SELECT h.scanner_id, h.hour_of_day,
       (SELECT max(location_id) FROM scanners s WHERE s.scanner_id = h.scanner_id) AS location_id,
       count(DISTINCT a.study_id) AS studies
FROM h LEFT JOIN acquisitions a ON a.scanner_id = h.scanner_id AND hour(a.acquired_at) = h.hour_of_day
GROUP BY ALL
"""

IMAGING_RECONCILIATION_SQL = """
WITH ids AS (SELECT study_id FROM studies UNION SELECT study_id FROM acquisitions),
l AS (SELECT DISTINCT study_id, order_id FROM acquisitions WHERE order_id IS NOT NULL),
i AS (SELECT study_id, CASE
        WHEN study_id NOT IN (SELECT study_id FROM studies) THEN 'not archived'
        WHEN study_id NOT IN (SELECT study_id FROM acquisitions) THEN 'not logged'
        WHEN study_id NOT IN (SELECT study_id FROM l) THEN NULL
        WHEN study_id NOT IN (SELECT study_id FROM l JOIN exam_orders USING (order_id)) THEN 'unknown order'
        WHEN study_id NOT IN (SELECT study_id FROM l JOIN reports USING (order_id)
                              WHERE report_datetime IS NOT NULL) THEN 'unread' END AS issue FROM ids)
SELECT study_id, issue, min(acquired_at) AS first_acquired_at
FROM i LEFT JOIN acquisitions USING (study_id) WHERE issue IS NOT NULL GROUP BY ALL
"""

PRIOR_STUDY_PREFETCH_SQL = f"""
WITH s AS (SELECT DISTINCT study_id, patient_id, {_group('modality')} AS modality, {_d('study_date')} AS d FROM studies)
SELECT o.order_id, o.patient_id, {_group('o.modality')} AS modality, s.study_id AS prior_study_id, s.d AS prior_date,
       CAST(CAST(o.order_datetime AS DATE) - s.d AS INTEGER) AS days_since_prior
FROM (SELECT *, row_number() OVER () AS n FROM exam_orders) o
JOIN s ON s.patient_id = o.patient_id AND s.modality = {_group('o.modality')} AND s.d < CAST(o.order_datetime AS DATE)
QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY s.d DESC, s.study_id DESC) = 1
"""

MISSED_FOLLOW_UP_IMAGING_SQL = f"""
WITH r AS (SELECT DISTINCT o.patient_id, r.order_id, r.report_id, CAST(r.report_datetime AS DATE) AS report_date
           FROM reports r JOIN exam_orders o USING (order_id)
           WHERE r.report_datetime IS NOT NULL AND contains(lower(r.report_text), '{FOLLOW_UP_PHRASE}'))
SELECT *, report_date + 90 AS due_date FROM r
WHERE report_date + 90 < DATE '2025-12-24' AND NOT EXISTS (
  SELECT 1 FROM studies s WHERE s.patient_id = r.patient_id
  AND {_d('s.study_date')} > r.report_date AND {_d('s.study_date')} <= r.report_date + 90)
"""
