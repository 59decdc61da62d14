"""Department operations over report-order pairs: trends, workload, SLAs and sketches."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlens.functions.dates import ntz_literal
from radlens.functions.modality import normalize_modality
from radlens.functions.text import CRITICAL_TERMS, count_mentions
from radlens.functions.timing import hours_between_exact
from radlens.operators import aggregates, pairs
from radlens.plans.common import as_datetime
from radlens.plans.sql_fragments import clean_pairs as _pairs, modality_group as _group
from radlens.sources.readers import read_table, read_tables



def _measured(spark: SparkSession, source_dir: str) -> DataFrame:
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    return pairs.measured_pairs(reports, orders)


def _all_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs whose times may be NULL."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    return pairs.join_reports_orders(reports, orders)


def daily_turnaround_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per signing day and modality group: pairs, mean turnaround hours and critical findings."""
    m = _measured(spark, source_dir).withColumn("report_date", F.to_date("report_datetime"))
    return aggregates.summarize_pairs(m, ["report_date", "modality"]) \
        .select("report_date", "modality", "total_studies", "avg_turnaround_hrs", "critical_findings")


def rolling_7day_turnaround(spark: SparkSession, source_dir: str, days: int = 7) -> DataFrame:
    """Trailing ``days``-day mean per site, from daily partial sums.

    Pairs are first reduced to one row per (site, day); the range window then
    runs over at most one row per calendar day per site.
    """
    m = _measured(spark, source_dir).withColumn("report_date", F.to_date("report_datetime"))
    daily = m.groupBy("location_id", "report_date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("turnaround_minutes").alias("minutes"))
    w = (Window.partitionBy("location_id").orderBy(F.unix_date("report_date"))
         .rangeBetween(-(days - 1), 0))
    rolled = daily.select("location_id", "report_date",
                          F.sum("n").over(w).alias("window_studies"),
                          F.sum("minutes").over(w).alias("_minutes"))
    return rolled.select("location_id", "report_date", F.col("window_studies").cast("long"),
                         (F.col("_minutes") / (F.col("window_studies") * F.lit(60.0))).alias("avg_turnaround_hrs_7d"))


def turnaround_sla_breach(spark: SparkSession, source_dir: str, limit_hours: float = 24) -> DataFrame:
    """Per modality group and site: pairs, pairs over ``limit_hours`` and their share."""
    m = _measured(spark, source_dir)
    breach = F.col("turnaround_minutes") > F.lit(float(limit_hours) * 60.0)
    agg = m.groupBy("modality", "location_id").agg(
        F.count(F.lit(1)).alias("total_studies"), F.count_if(breach).alias("breaches"))
    return agg.withColumn("breach_rate", F.col("breaches") / F.col("total_studies"))


def modality_mix_by_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders per site pivoted by normalized modality (conditional counts, one aggregate)."""
    orders = read_table(spark, source_dir, "exam_orders").select("location_id", "modality")
    group = normalize_modality("modality")
    cols = [F.count_if(group == F.lit(g)).alias(g.lower()) for g in ("CT", "MRI", "XRAY", "US", "OTHER")]
    return orders.groupBy("location_id").agg(*cols, F.count(F.lit(1)).alias("total"))


def physician_critical_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reading physician: pairs read, critical findings and their share."""
    p = _all_pairs(spark, source_dir)
    agg = p.groupBy("attending_physician_id").agg(
        F.count(F.lit(1)).alias("total_studies"),
        F.count_if(F.col("critical_finding_flag")).alias("critical_findings"))
    return agg.withColumn("critical_rate", F.col("critical_findings") / F.col("total_studies"))


def top_physicians_by_volume(spark: SparkSession, source_dir: str, top_n: int = 5) -> DataFrame:
    """Top ``top_n`` readers per site; the ranking window runs over per-physician counts."""
    p = _all_pairs(spark, source_dir)
    counts = p.groupBy("location_id", "attending_physician_id").agg(F.count(F.lit(1)).alias("total_studies"))
    w = Window.partitionBy("location_id").orderBy(F.desc("total_studies"), F.asc("attending_physician_id"))
    return (counts.withColumn("rank_no", F.row_number().over(w)).where(F.col("rank_no") <= top_n)
            .select("location_id", "rank_no", "attending_physician_id", "total_studies"))


def physician_hourly_workload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per reading physician and wall-clock hour of signing: reports signed."""
    p = _all_pairs(spark, source_dir).where(F.col("report_datetime").isNotNull())
    return p.groupBy("attending_physician_id", F.hour("report_datetime").alias("hour_of_day")) \
        .agg(F.count(F.lit(1)).alias("signed_reports"))


def turnaround_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs per modality group and whole-hour turnaround bucket (floor, so -0.5 h is bucket -1)."""
    m = _measured(spark, source_dir)
    bucket = F.floor(F.col("turnaround_minutes") / F.lit(60)).cast("long")
    return m.groupBy("modality", bucket.alias("bucket_hr")).agg(F.count(F.lit(1)).alias("pairs"))


def report_length_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per modality group: pairs, empty reports, mean and longest report length in characters."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    p = reports.select("order_id", "report_text").join(orders.select("order_id", "modality"), "order_id")
    length = F.char_length("report_text")
    return p.groupBy(normalize_modality("modality").alias("modality")).agg(
        F.count(F.lit(1)).alias("reports"),
        F.count_if(length == 0).alias("empty_reports"),
        F.avg(length).alias("avg_chars"),
        F.max(length).cast("int").alias("max_chars"))


def report_text_search(spark: SparkSession, source_dir: str, term: str = "effusion") -> DataFrame:
    """Reports mentioning ``term`` (ignoring case), with the number of non-overlapping mentions."""
    reports = read_table(spark, source_dir, "reports").select("report_id", "order_id", "report_text")
    found = reports.select("report_id", "order_id", count_mentions("report_text", term).alias("occurrences"))
    return found.where(F.col("occurrences") > 0)


def overdue_orders(spark: SparkSession, source_dir: str, as_of=None, hours_limit: float = 24) -> DataFrame:
    """Orders placed at least ``hours_limit`` hours before ``as_of`` with no report signed by then."""
    as_of = as_datetime(as_of)
    orders, reports = read_tables(spark, source_dir, "exam_orders", "reports")
    cutoff = as_of - timedelta(hours=float(hours_limit))
    waiting = orders.where(F.col("order_datetime") <= ntz_literal(cutoff))
    signed = reports.where(F.col("report_datetime") <= ntz_literal(as_of)).select("order_id").distinct()
    return (waiting.join(signed, "order_id", "left_anti")
            .select("order_id", "modality", "order_datetime", "location_id", "attending_physician_id",
                    hours_between_exact(ntz_literal(as_of), F.col("order_datetime")).alias("hours_waiting")))


def addendum_reports(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders reported more than once: distinct reports and first and last signing times."""
    reports = read_table(spark, source_dir, "reports").select("order_id", "report_id", "report_datetime")
    agg = reports.groupBy("order_id").agg(
        F.countDistinct("report_id").alias("report_count"),
        F.min("report_datetime").alias("first_report_datetime"),
        F.max("report_datetime").alias("last_report_datetime"))
    return agg.where(F.col("report_count") >= 2)


def turnaround_by_order_hour(spark: SparkSession, source_dir: str, limit_hours: float = 24) -> DataFrame:
    """Turnaround by the hour of day the order was placed, per normalized modality.

    Shows which ordering hours wait longest, for rota planning: pairs, mean
    turnaround hours and the share of pairs over ``limit_hours``.
    """
    m = _measured(spark, source_dir)
    late = F.col("turnaround_minutes") > F.lit(float(limit_hours) * 60.0)
    agg = m.groupBy("modality", F.hour("order_datetime").alias("order_hour")).agg(
        F.count(F.lit(1)).alias("pairs"), F.sum("turnaround_minutes").alias("_minutes"),
        F.count_if(late).alias("_late"))
    return agg.select("modality", "order_hour", "pairs",
                      (F.col("_minutes") / (F.col("pairs") * F.lit(60.0))).alias("avg_turnaround_hrs"),
                      (F.col("_late") / F.col("pairs")).alias("late_share"))


def delayed_critical_results(spark: SparkSession, source_dir: str, limit_hours: float = 1) -> DataFrame:
    """Critical findings signed more than ``limit_hours`` after the order, per site.

    A critical result should reach the referrer fast; this counts, per site
    and normalized modality, the flagged pairs and how many were signed late,
    with the longest delay in hours.
    """
    m = _measured(spark, source_dir).where(F.col("critical_finding_flag"))
    late = F.col("turnaround_minutes") > F.lit(float(limit_hours) * 60.0)
    return m.groupBy("location_id", "modality").agg(
        F.count(F.lit(1)).alias("critical_pairs"), F.count_if(late).alias("late_pairs"),
        (F.max("turnaround_minutes") / F.lit(60.0)).alias("max_delay_hrs"))


def physician_turnaround_percentiles(spark: SparkSession, source_dir: str,
                                     quantiles=(0.5, 0.9)) -> DataFrame:
    """Exact median and 90th percentile turnaround per reading physician.

    Turnaround is a whole number of minutes, so each physician's distribution is
    an aggregate of counts per minute value (map-side combined, so a busy reader
    is one partial row per value and partition); a running sum over those
    values, whose number is bounded by the turnaround range rather than by the
    volume, finds the nearest-rank value (rank ``ceil(q * n)``).
    """
    m = _measured(spark, source_dir)
    per_value = m.groupBy("attending_physician_id", "turnaround_minutes").agg(F.count(F.lit(1)).alias("k"))
    w_run = Window.partitionBy("attending_physician_id").orderBy("turnaround_minutes") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_all = Window.partitionBy("attending_physician_id")
    ranked = per_value.select("attending_physician_id", "turnaround_minutes",
                              F.sum("k").over(w_run).alias("cum"), F.sum("k").over(w_all).alias("n"))
    picks = [F.min(F.when(F.col("cum") >= F.greatest(F.ceil(F.col("n") * F.lit(q)), F.lit(1)),
                          F.col("turnaround_minutes")))
             .alias(f"_q{i}") for i, q in enumerate(quantiles)]
    agg = ranked.groupBy("attending_physician_id").agg(F.max("n").cast("long").alias("pairs"), *picks)
    names = ["median_hrs" if q == 0.5 else f"p{int(round(q * 100))}_hrs" for q in quantiles]
    return agg.select("attending_physician_id", "pairs",
                      *[(F.col(f"_q{i}") / F.lit(60.0)).alias(name) for i, name in enumerate(names)])


def unflagged_critical_reports(spark: SparkSession, source_dir: str, terms=CRITICAL_TERMS) -> DataFrame:
    """Reports whose IMPRESSION section names a critical finding but are flagged false.

    A rule-based safety net next to the learned classifier: the section is the
    text after the first ``IMPRESSION:`` header (any case); matched_term is the
    first listed term it contains, ignoring case.
    """
    reports = read_table(spark, source_dir, "reports").select(
        "report_id", "order_id", "report_datetime", "critical_finding_flag", "report_text")
    section = F.lower(F.regexp_extract("report_text", r"(?is)impression:(.*)$", 1))
    matched = None
    for term in terms:
        cond = F.contains(section, F.lit(term.lower()))
        matched = F.when(cond, F.lit(term)) if matched is None else matched.when(cond, F.lit(term))
    return (reports.where(~F.col("critical_finding_flag"))
            .withColumn("matched_term", matched).where(F.col("matched_term").isNotNull())
            .select("report_id", "order_id", "report_datetime", "matched_term"))


def report_completion_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per site and order month: orders, and how many were first reported within 24 h, 72 h, 7 days, or never.

    Each order's first signing time comes from an aggregate of reports per
    order (map-side combined), joined to orders on their unique id; the delay
    is exact wall-clock hours from order to first report. Orders without a
    time are left out.
    """
    orders, reports = read_tables(spark, source_dir, "exam_orders", "reports")
    first = (reports.where(F.col("report_datetime").isNotNull())
             .groupBy("order_id").agg(F.min("report_datetime").alias("first_report")))
    placed = orders.where(F.col("order_datetime").isNotNull()) \
        .select("order_id", "location_id", "order_datetime")
    delay = hours_between_exact("first_report", "order_datetime")
    joined = placed.join(first, "order_id", "left").select(
        "location_id", F.date_format("order_datetime", "yyyy-MM").alias("order_month"), delay.alias("h"))
    within = [F.count_if(F.col("h") <= F.lit(limit)).alias(name)
              for name, limit in (("within_24h", 24), ("within_72h", 72), ("within_7d", 168))]
    return joined.groupBy("location_id", "order_month").agg(
        F.count(F.lit(1)).alias("orders"), *within, F.count_if(F.col("h").isNull()).alias("never_reported"))


# ---------------------------------------------------------------- sketches

def approx_turnaround_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Median, p90 and p99 per modality with ``percentile_approx`` (rank error 1/accuracy)."""
    m = _measured(spark, source_dir).withColumn("h", F.col("turnaround_minutes") / F.lit(60.0))
    q = F.percentile_approx("h", [0.5, 0.9, 0.99], accuracy)
    agg = m.groupBy("modality").agg(F.count(F.lit(1)).alias("pairs"), q.alias("q"))
    return agg.select("modality", "pairs", F.col("q")[0].alias("p50_hrs"),
                      F.col("q")[1].alias("p90_hrs"), F.col("q")[2].alias("p99_hrs"))


def approx_distinct_patients(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct patients per site.

    Exact for every site: rows shrink to one per (site, patient) before they
    are counted, so a busy site is no hot key.
    """
    pairs = (read_table(spark, source_dir, "exam_orders").groupBy("location_id", "patient_id")
             .agg(F.count(F.lit(1)).alias("orders")))
    return pairs.groupBy("location_id").agg(F.sum("orders").alias("orders"), F.count("patient_id").alias("approx_patients"))


def approx_frequent_patients(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Patients holding more than ``share`` of all study rows (e.g. scanner QA phantoms).

    Counts per patient are exact and map-side combined, so a phantom holding a
    third of the feed costs one partial row per input partition; the total row
    count is a single scalar.
    """
    studies = read_table(spark, source_dir, "studies").select("patient_id")
    total = studies.count()
    counts = studies.groupBy("patient_id").agg(F.count(F.lit(1)).alias("est_studies"))
    return counts.where(F.col("est_studies") > F.lit(share * total))


# ---------------------------------------------------------------- reference SQL (DuckDB)

DAILY_TURNAROUND_TREND_SQL = f"""
SELECT CAST(report_datetime AS DATE) AS report_date, modality, CAST(count(*) AS BIGINT) AS total_studies,
       sum(minutes) / (60.0 * count(*)) AS avg_turnaround_hrs,
       CAST(count(*) FILTER (WHERE critical_finding_flag) AS BIGINT) AS critical_findings
FROM ({_pairs()}) GROUP BY ALL
"""

ROLLING_7DAY_TURNAROUND_SQL = f"""
WITH p AS ({_pairs()}),
days AS (SELECT DISTINCT location_id, CAST(report_datetime AS DATE) AS report_date FROM p)
SELECT days.location_id, days.report_date, CAST(count(*) AS BIGINT) AS window_studies,
       sum(p.minutes) / (60.0 * count(*)) AS avg_turnaround_hrs_7d
FROM days JOIN p ON p.location_id = days.location_id
 AND CAST(p.report_datetime AS DATE) BETWEEN days.report_date - INTERVAL 6 DAY AND days.report_date
GROUP BY days.location_id, days.report_date
"""

TURNAROUND_SLA_BREACH_SQL = f"""
SELECT modality, location_id, CAST(count(*) AS BIGINT) AS total_studies,
       CAST(count(*) FILTER (WHERE minutes / 60.0 > 24) AS BIGINT) AS breaches,
       count(*) FILTER (WHERE minutes / 60.0 > 24) / count(*) AS breach_rate
FROM ({_pairs()}) GROUP BY ALL
"""

MODALITY_MIX_BY_LOCATION_SQL = f"""
SELECT location_id,
       CAST(count(*) FILTER (WHERE g = 'CT') AS BIGINT) AS ct, CAST(count(*) FILTER (WHERE g = 'MRI') AS BIGINT) AS mri,
       CAST(count(*) FILTER (WHERE g = 'XRAY') AS BIGINT) AS xray, CAST(count(*) FILTER (WHERE g = 'US') AS BIGINT) AS us,
       CAST(count(*) FILTER (WHERE g = 'OTHER') AS BIGINT) AS other, CAST(count(*) AS BIGINT) AS total
FROM (SELECT location_id, {_group('modality')} AS g FROM exam_orders) GROUP BY location_id
"""

_ALL_PAIRS = "reports r JOIN exam_orders o ON r.order_id = o.order_id"

PHYSICIAN_CRITICAL_RATE_SQL = f"""
SELECT o.attending_physician_id, CAST(count(*) AS BIGINT) AS total_studies,
       CAST(count(*) FILTER (WHERE r.critical_finding_flag) AS BIGINT) AS critical_findings,
       count(*) FILTER (WHERE r.critical_finding_flag) / count(*) AS critical_rate
FROM {_ALL_PAIRS} GROUP BY o.attending_physician_id
"""

TOP_PHYSICIANS_BY_VOLUME_SQL = f"""
SELECT location_id, CAST(rank_no AS INTEGER) AS rank_no, attending_physician_id, total_studies FROM (
  SELECT o.location_id, o.attending_physician_id, CAST(count(*) AS BIGINT) AS total_studies,
         row_number() OVER (PARTITION BY o.location_id ORDER BY count(*) DESC, o.attending_physician_id) AS rank_no
  FROM {_ALL_PAIRS} GROUP BY o.location_id, o.attending_physician_id)
WHERE rank_no <= 5
"""

PHYSICIAN_HOURLY_WORKLOAD_SQL = f"""
SELECT o.attending_physician_id, CAST(hour(r.report_datetime) AS INTEGER) AS hour_of_day,
       CAST(count(*) AS BIGINT) AS signed_reports
FROM {_ALL_PAIRS} WHERE r.report_datetime IS NOT NULL GROUP BY ALL
"""

TURNAROUND_HISTOGRAM_SQL = f"""
SELECT modality, CAST(floor(minutes / 60.0) AS BIGINT) AS bucket_hr, CAST(count(*) AS BIGINT) AS pairs
FROM ({_pairs()}) GROUP BY ALL
"""

REPORT_LENGTH_STATS_SQL = f"""
SELECT {_group('o.modality')} AS modality, CAST(count(*) AS BIGINT) AS reports,
       CAST(count(*) FILTER (WHERE length(r.report_text) = 0) AS BIGINT) AS empty_reports,
       avg(length(r.report_text)) AS avg_chars, CAST(max(length(r.report_text)) AS INTEGER) AS max_chars
FROM {_ALL_PAIRS} GROUP BY ALL
"""

REPORT_TEXT_SEARCH_SQL = """
SELECT report_id, order_id,
       CAST((length(lower(report_text)) - length(replace(lower(report_text), 'effusion', ''))) / 8 AS INTEGER)
         AS occurrences
FROM reports WHERE contains(lower(report_text), 'effusion')
"""

OVERDUE_ORDERS_SQL = """
SELECT o.order_id, o.modality, o.order_datetime, o.location_id, o.attending_physician_id,
       epoch_us(TIMESTAMP '2025-12-24 00:00:00' - o.order_datetime) / 3600000000.0 AS hours_waiting
FROM exam_orders o
WHERE o.order_datetime <= TIMESTAMP '2025-12-23 00:00:00'
  AND NOT EXISTS (SELECT 1 FROM reports r WHERE r.order_id = o.order_id
                  AND r.report_datetime <= TIMESTAMP '2025-12-24 00:00:00')
"""

ADDENDUM_REPORTS_SQL = """
SELECT order_id, CAST(count(DISTINCT report_id) AS BIGINT) AS report_count,
       min(report_datetime) AS first_report_datetime, max(report_datetime) AS last_report_datetime
FROM reports GROUP BY order_id HAVING count(DISTINCT report_id) >= 2
"""

TURNAROUND_BY_ORDER_HOUR_SQL = f"""
SELECT modality, CAST(hour(order_datetime) AS INTEGER) AS order_hour, CAST(count(*) AS BIGINT) AS pairs,
       sum(minutes) / (60.0 * count(*)) AS avg_turnaround_hrs,
       count(*) FILTER (WHERE minutes > 24 * 60) / count(*) AS late_share
FROM ({_pairs()}) GROUP BY ALL
"""

DELAYED_CRITICAL_RESULTS_SQL = f"""
SELECT location_id, modality, CAST(count(*) AS BIGINT) AS critical_pairs,
       CAST(count(*) FILTER (WHERE minutes > 60) AS BIGINT) AS late_pairs, max(minutes) / 60.0 AS max_delay_hrs
FROM ({_pairs()}) WHERE critical_finding_flag GROUP BY ALL
"""

PHYSICIAN_TURNAROUND_PERCENTILES_SQL = f"""
SELECT attending_physician_id, CAST(count(*) AS BIGINT) AS pairs,
       quantile_disc(minutes, 0.5) / 60.0 AS median_hrs, quantile_disc(minutes, 0.9) / 60.0 AS p90_hrs
FROM ({_pairs()}) GROUP BY attending_physician_id
"""

UNFLAGGED_CRITICAL_REPORTS_SQL = """
SELECT report_id, order_id, report_datetime, matched_term FROM (
  SELECT *, CASE
      WHEN contains(sec, 'haemorrhage') THEN 'haemorrhage' WHEN contains(sec, 'hemorrhage') THEN 'hemorrhage'
      WHEN contains(sec, 'pneumothorax') THEN 'pneumothorax' WHEN contains(sec, 'embol') THEN 'embol'
      WHEN contains(sec, 'intraperitoneal air') THEN 'intraperitoneal air' WHEN contains(sec, 'aneurysm') THEN 'aneurysm'
      WHEN contains(sec, 'occlusion') THEN 'occlusion' WHEN contains(sec, 'fracture') THEN 'fracture' END AS matched_term
  FROM (SELECT *, lower(regexp_extract(report_text, '(?is)impression:(.*)$', 1)) AS sec FROM reports
        WHERE NOT critical_finding_flag))
WHERE matched_term IS NOT NULL
"""

REPORT_COMPLETION_FUNNEL_SQL = """
WITH f AS (SELECT order_id, min(report_datetime) AS first_report FROM reports
           WHERE report_datetime IS NOT NULL GROUP BY order_id),
j AS (SELECT o.location_id, strftime(o.order_datetime, '%Y-%m') AS order_month,
             epoch_us(f.first_report - o.order_datetime) / 3600000000.0 AS h
      FROM exam_orders o LEFT JOIN f ON o.order_id = f.order_id WHERE o.order_datetime IS NOT NULL)
SELECT location_id, order_month, CAST(count(*) AS BIGINT) AS orders,
       CAST(count(*) FILTER (WHERE h <= 24) AS BIGINT) AS within_24h,
       CAST(count(*) FILTER (WHERE h <= 72) AS BIGINT) AS within_72h,
       CAST(count(*) FILTER (WHERE h <= 168) AS BIGINT) AS within_7d,
       CAST(count(*) FILTER (WHERE h IS NULL) AS BIGINT) AS never_reported
FROM j GROUP BY location_id, order_month
"""
