"""Turnaround reporting: report-order pairs, their measures and the audited summary job.

The summary follows the department's daily job: keep the reports signed in the
last ``days_back`` days, pair them with their orders, drop pairs without an
order time, measure whole-minute turnaround, normalize the modality, aggregate
per modality, site and physician, and only then look the names up, so the
lookups join a handful of aggregated rows instead of every pair.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from radlens.functions.dates import ntz_literal
from radlens.functions.modality import normalize_modality
from radlens.functions.timing import turnaround_hours
from radlens.operators import aggregates, filters, lookups, pairs
from radlens.plans.common import DEFAULT_DAYS_BACK, as_datetime
from radlens.plans.sql_fragments import clean_pairs as _pairs
from radlens.plans.sql_fragments import modality_group as _group
from radlens.plans.sql_fragments import turnaround_minutes as _minutes
from radlens.session import job_folder
from radlens.sinks.audit import RunLog
from radlens.sinks.publish import current_and_archive, read_run, read_runs, successful_runs, write_run_partition
from radlens.sinks.slices import current_rows, replace_slices
from radlens.sources.readers import read_or_empty, read_table, read_tables
from radlens.sources.schemas import RUN_AUDIT

SUMMARY_JOB_NAME = "turnaround_summary_daily"
SUMMARY_KEYS = ["modality", "location_id", "attending_physician_id"]
SUMMARY_COLUMNS = ["modality", "location_name", "physician_name",
                   "total_studies", "avg_turnaround_hrs", "critical_findings"]
SUMMARY_SCHEMA = T.StructType([
    T.StructField("modality", T.StringType()),
    T.StructField("location_name", T.StringType()),
    T.StructField("physician_name", T.StringType()),
    T.StructField("total_studies", T.LongType()),
    T.StructField("avg_turnaround_hrs", T.DoubleType()),
    T.StructField("critical_findings", T.LongType()),
])


# ---------------------------------------------------------------- builders

def build_turnaround_summary(recent_reports: DataFrame, orders: DataFrame,
                             physicians: DataFrame, locations: DataFrame) -> DataFrame:
    """Lazy summary over already-filtered reports. Groups by ids, outputs names."""
    measured = pairs.measured_pairs(recent_reports, orders)
    summary = aggregates.summarize_pairs(measured, SUMMARY_KEYS)
    named = lookups.lookup_location(lookups.lookup_physician(summary, physicians), locations)
    return named.select(*SUMMARY_COLUMNS)


def summary_at(reports, orders, physicians, locations, as_of: datetime, days_back: int) -> DataFrame:
    """Lazy summary for the lookback window ending at ``as_of``."""
    recent = filters.lookback_filter(reports, as_of, days_back)
    return build_turnaround_summary(recent, orders, physicians, locations)


# ---------------------------------------------------------------- the audited job

def run_turnaround_summary(spark: SparkSession, source_dir: str, output_dir: str,
                           as_of: datetime, days_back: int = DEFAULT_DAYS_BACK,
                           job_id: str | None = None) -> tuple[str, DataFrame]:
    """Run the audited summary job once; returns (job_id, published rows of this run).

    Appends STARTED to ``<output_dir>/run_audit``, fails when the lookback holds
    no report, writes the summary as this run's partition of
    ``<output_dir>/summaries`` and appends SUCCESS, which makes it current. On
    any error FAILED is appended and the error re-raised; the current summary
    stays the previous successful run's.
    """
    log = RunLog(spark, f"{output_dir}/run_audit")
    with log.run(SUMMARY_JOB_NAME, job_id) as run_id:
        reports, orders, physicians, locations = read_tables(
            spark, source_dir, "reports", "exam_orders", "physicians", "locations")
        recent = filters.require_rows(filters.lookback_filter(reports, as_of, days_back))
        summary = build_turnaround_summary(recent, orders, physicians, locations)
        write_run_partition(summary, f"{output_dir}/summaries", run_id)
    return run_id, read_run(spark, f"{output_dir}/summaries", SUMMARY_SCHEMA, run_id).select(*SUMMARY_COLUMNS)


def published_summaries(spark: SparkSession, output_dir: str) -> tuple[DataFrame, DataFrame]:
    """(current, archive) summaries of the job's output folder."""
    runs = read_runs(spark, f"{output_dir}/summaries", SUMMARY_SCHEMA)
    events = RunLog(spark, f"{output_dir}/run_audit").events()
    return current_and_archive(runs, events, SUMMARY_JOB_NAME)


def turnaround_summary(spark: SparkSession, source_dir: str, as_of=None,
                       days_back: int = DEFAULT_DAYS_BACK, output_dir: str | None = None) -> DataFrame:
    """Audited, published turnaround summary per modality, site and physician."""
    out = output_dir or job_folder(spark, "turnaround_summary", source_dir)
    _, rows = run_turnaround_summary(spark, source_dir, out, as_datetime(as_of), days_back)
    return rows


def publish_with_archive(spark: SparkSession, source_dir: str, as_of=None,
                         days_back: int = DEFAULT_DAYS_BACK, output_dir: str | None = None) -> DataFrame:
    """Publish the summaries of yesterday and today and return every published row with its status.

    A day is published once: a later call for it returns what was published. The
    latest run is the current one, earlier runs are the archive; columns
    ``publication`` ('current' or 'archive') and ``job_id`` tell them apart.
    """
    out = output_dir or job_folder(spark, "publish_with_archive", source_dir, days_back=days_back)
    as_of = as_datetime(as_of)
    runs = read_or_empty(spark, f"{out}/run_audit", RUN_AUDIT)
    published = {r.job_id for r in successful_runs(runs, SUMMARY_JOB_NAME).collect()}  # one row per day
    for when in (as_of - timedelta(days=1), as_of):
        job_id = f"{SUMMARY_JOB_NAME}-{when:%Y-%m-%dT%H%M%S}"
        if job_id not in published:
            run_turnaround_summary(spark, source_dir, out, when, days_back, job_id)
    current, archive = published_summaries(spark, out)
    return (current.withColumn("publication", F.lit("current"))
            .unionByName(archive.withColumn("publication", F.lit("archive")))
            .select("publication", "job_id", *SUMMARY_COLUMNS))


# ---------------------------------------------------------------- single steps

def lookback_filter(spark: SparkSession, source_dir: str, as_of=None,
                    days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Reports signed from ``as_of - days_back days`` to ``as_of``, both included."""
    return filters.lookback_filter(read_table(spark, source_dir, "reports"), as_datetime(as_of), days_back)


def require_rows(spark: SparkSession, source_dir: str, as_of=None,
                 days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """The lookback window's reports; raises when the period has no reports."""
    return filters.require_rows(lookback_filter(spark, source_dir, as_of, days_back))


def join_reports_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every report paired with every order row of its order_id, five columns from each."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    return pairs.join_reports_orders(reports, orders)


def quality_issue_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every report-order pair with its first data-quality issue, if any."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    labelled = pairs.quality_issue_labels(pairs.join_reports_orders(reports, orders))
    return labelled.select("report_id", "order_id", "report_datetime", "order_datetime",
                           "data_quality_issue")


def clean_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report-order pairs having both a report time and an order time."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    clean = pairs.clean_rows(pairs.join_reports_orders(reports, orders))
    return clean.select("report_id", "order_id", "report_datetime", "critical_finding_flag",
                        "patient_id", "modality", "order_datetime", "location_id",
                        "attending_physician_id")


def normalize_modality_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order's raw modality code with its reporting group."""
    orders = read_table(spark, source_dir, "exam_orders")
    return orders.select("order_id", "modality",
                         normalize_modality("modality").alias("normalized_modality"))


def lookup_physician(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its reading physician's name (NULL when unknown)."""
    orders, physicians = read_tables(spark, source_dir, "exam_orders", "physicians")
    named = lookups.lookup_physician(orders.select("order_id", "attending_physician_id"), physicians)
    return named.select("order_id", "attending_physician_id", "physician_name")


def lookup_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order with its site name (NULL when unknown)."""
    orders, locations = read_tables(spark, source_dir, "exam_orders", "locations")
    named = lookups.lookup_location(orders.select("order_id", "location_id"), locations)
    return named.select("order_id", "location_id", "location_name")


def turnaround_hours_per_pair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-minute turnaround hours of every pair with both times."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    clean = pairs.clean_rows(pairs.join_reports_orders(reports, orders))
    return clean.select("report_id", "order_id",
                        turnaround_hours("report_datetime", "order_datetime").alias("turnaround_hrs"))


def _all_time_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    measured = pairs.measured_pairs(reports, orders)
    return aggregates.summarize_pairs(measured, SUMMARY_KEYS)


def study_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs per modality group, site id and physician id over the whole history."""
    return _all_time_measures(spark, source_dir).select(*SUMMARY_KEYS, "total_studies")


def mean_turnaround(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mean turnaround hours per modality group, site id and physician id."""
    return _all_time_measures(spark, source_dir).select(*SUMMARY_KEYS, "avg_turnaround_hrs")


def critical_findings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Critical findings per modality group, site id and physician id."""
    return _all_time_measures(spark, source_dir).select(*SUMMARY_KEYS, "critical_findings")


# ---------------------------------------------------------------- variants of the summary

def summary_diff_vs_previous(spark: SparkSession, source_dir: str, as_of=None,
                             days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Rows added to or removed from the summary since the previous day's run.

    Both days' summaries come from one pass: reports of the union of the two
    lookback windows are paired once, each pair is tagged with the run(s) whose
    window holds it, and one aggregate keyed by run computes both. Equal rows,
    with the mean rounded to 6 decimals, then add one for today and take one away
    for yesterday; what remains was added or removed that many times.
    """
    as_of = as_datetime(as_of)
    yesterday_as_of = as_of - timedelta(days=1)
    reports, orders, physicians, locations = read_tables(
        spark, source_dir, "reports", "exam_orders", "physicians", "locations")
    recent = filters.lookback_filter(reports, as_of, days_back + 1)
    measured = pairs.measured_pairs(recent, orders)
    t = F.col("report_datetime")

    def within(end: datetime) -> Column:
        low, high = filters.lookback_bounds(end, days_back)
        return (t >= ntz_literal(low)) & (t <= ntz_literal(high))

    runs = F.filter(F.array(F.when(within(as_of), F.lit("today")),
                            F.when(within(yesterday_as_of), F.lit("yesterday"))), lambda x: x.isNotNull())
    tagged = measured.withColumn("run", F.explode(runs))
    summary = aggregates.summarize_pairs(tagged, ["run", *SUMMARY_KEYS])
    named = lookups.lookup_location(lookups.lookup_physician(summary, physicians), locations)
    balance = F.sum(F.when(F.col("run") == "today", 1).otherwise(-1))
    changed = (named.withColumn("avg_turnaround_hrs", F.round("avg_turnaround_hrs", 6))
               .groupBy(*SUMMARY_COLUMNS).agg(balance.alias("balance")).where(F.col("balance") != 0))
    times = F.explode(F.sequence(F.lit(1), F.abs("balance").cast("int")))
    return (changed.withColumn("_copy", times)
            .select(F.when(F.col("balance") > 0, "added").otherwise("removed").alias("change"), *SUMMARY_COLUMNS))


def summary_rollup(spark: SparkSession, source_dir: str, as_of=None,
                   days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Summary with subtotals: level 0 per modality/site/physician up to level 3, the total."""
    reports, orders = read_tables(spark, source_dir, "reports", "exam_orders")
    recent = filters.lookback_filter(reports, as_datetime(as_of), days_back)
    measured = pairs.measured_pairs(recent, orders)
    rolled = measured.rollup(*SUMMARY_KEYS).agg(
        *aggregates.turnaround_measures(), F.grouping_id().alias("_gid"))
    level = F.bit_count(F.col("_gid")).cast("int")
    return (aggregates.finish_turnaround(rolled).withColumn("level", level)
            .select("level", *SUMMARY_KEYS, "total_studies", "avg_turnaround_hrs", "critical_findings"))


def build_backfill(reports: DataFrame, orders: DataFrame, physicians: DataFrame, locations: DataFrame,
                   start: datetime, end: datetime, days_back: int = DEFAULT_DAYS_BACK) -> DataFrame:
    """Lazy summaries at every midnight from ``start`` to ``end``, with an ``as_of`` column.

    Instead of running the job once per day, pairs are aggregated per signing day
    and group, and only these rows are expanded to the midnights whose lookback
    window contains the day. A report signed exactly at midnight also counts in
    the window ending there, so such reports are aggregated apart.
    """
    low, high = ntz_literal(start - timedelta(days=days_back)), ntz_literal(end)
    recent = reports.where((F.col("report_datetime") >= low) & (F.col("report_datetime") <= high))
    signed = (pairs.measured_pairs(recent, orders)
              .withColumn("_day", F.to_date("report_datetime"))
              .withColumn("_at_midnight", F.col("report_datetime") == F.col("_day").cast("timestamp_ntz")))
    per_day = signed.groupBy("_day", "_at_midnight", *SUMMARY_KEYS).agg(*aggregates.turnaround_measures())
    # midnights m with m - days_back <= t <= m
    first = F.greatest(F.when(F.col("_at_midnight"), F.col("_day")).otherwise(F.date_add("_day", 1)),
                       F.lit(start.date()))
    last = F.least(F.date_add("_day", days_back), F.lit(end.date()))
    expanded = (per_day.where(first <= last)  # sequence() would count down otherwise
                .withColumn("_midnight", F.explode(F.sequence(first, last)))
                .withColumn("as_of", F.col("_midnight").cast("timestamp_ntz")))
    summary = aggregates.finish_turnaround(expanded.groupBy("as_of", *SUMMARY_KEYS).agg(
        *[F.sum(c).alias(c) for c in ("total_studies", "_minutes_sum", "critical_findings")]))
    named = lookups.lookup_location(lookups.lookup_physician(summary, physicians), locations)
    return named.select("as_of", *SUMMARY_COLUMNS)


def _signing_span(reports: DataFrame) -> tuple[datetime, datetime] | None:
    """Midnights ending the days of the earliest and of the latest report."""
    days = reports.agg(F.min("report_datetime").alias("first"), F.max("report_datetime").alias("last")).first()
    if days["first"] is None:
        return None
    return tuple(datetime(t.year, t.month, t.day) + timedelta(days=1) for t in (days["first"], days["last"]))


def backfill_daily_summaries(spark: SparkSession, source_dir: str, start=None, end=None,
                             days_back: int = DEFAULT_DAYS_BACK, output_dir: str | None = None) -> DataFrame:
    """The summary as it would have run at every midnight from ``start`` to ``end``.

    By default these are the midnights ending the days of the earliest and of the
    latest report. Results are written with one partition per ``as_of``; running
    a day again replaces that day's rows, also when none are left.
    """
    tables = read_tables(spark, source_dir, "reports", "exam_orders", "physicians", "locations")
    out = output_dir or job_folder(spark, "backfill_daily_summaries", source_dir)
    if start is None or end is None:
        span = _signing_span(tables[0])
        if span is None:
            return spark.createDataFrame([], _BACKFILL_SCHEMA)
        start, end = start or span[0], end or span[1]
    start, end = as_datetime(start), as_datetime(end)
    days = [(start + timedelta(days=n)).strftime("%Y-%m-%d") for n in range((end - start).days + 1)]
    result = build_backfill(*tables, start, end, days_back).withColumn(AS_OF_DAY, F.date_format("as_of", "yyyy-MM-dd"))
    # One writer per day: the summaries are small after aggregation, so gathering a
    # day's rows in one task costs little and writes one file per day partition.
    # An explicit task count keeps the writes parallel (it is not coalesced away).
    writers = max(1, min(len(days), spark.sparkContext.defaultParallelism))
    replace_slices(result.repartition(writers, AS_OF_DAY), out, AS_OF_DAY, dict.fromkeys(days))
    return (current_rows(spark, out, _BACKFILL_SCHEMA, AS_OF_DAY)
            .where(F.col(AS_OF_DAY).isin(days)).select("as_of", *SUMMARY_COLUMNS))


AS_OF_DAY = "as_of_day"
_BACKFILL_SCHEMA = T.StructType([T.StructField("as_of", T.TimestampNTZType())] + list(SUMMARY_SCHEMA.fields))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_RECENT = ("r.report_datetime BETWEEN TIMESTAMP '2025-12-17 00:00:00' "
           "AND TIMESTAMP '2025-12-24 00:00:00'")


def _summary_sql(where: str) -> str:
    return f"""
SELECT s.modality, l.location_name, p.name AS physician_name, s.total_studies,
       s.avg_turnaround_hrs, s.critical_findings
FROM (SELECT modality, location_id, attending_physician_id,
             CAST(count(*) AS BIGINT) AS total_studies,
             sum(minutes) / (60.0 * count(*)) AS avg_turnaround_hrs,
             CAST(count(*) FILTER (WHERE critical_finding_flag) AS BIGINT) AS critical_findings
      FROM ({_pairs(where)}) GROUP BY ALL) s
LEFT JOIN physicians p ON s.attending_physician_id = p.physician_id
LEFT JOIN locations l ON s.location_id = l.location_id
"""


TURNAROUND_SUMMARY_SQL = _summary_sql(_RECENT)

LOOKBACK_FILTER_SQL = """
SELECT * FROM reports
WHERE report_datetime BETWEEN TIMESTAMP '2025-12-17 00:00:00' AND TIMESTAMP '2025-12-24 00:00:00'
"""

REQUIRE_ROWS_SQL = LOOKBACK_FILTER_SQL

JOIN_REPORTS_ORDERS_SQL = """
SELECT r.report_id, r.order_id, r.report_datetime, r.critical_finding_flag, r.report_text,
       o.patient_id, o.modality, o.order_datetime, o.location_id, o.attending_physician_id
FROM reports r JOIN exam_orders o ON r.order_id = o.order_id
"""

QUALITY_ISSUE_LABELS_SQL = """
SELECT r.report_id, r.order_id, r.report_datetime, o.order_datetime,
       CASE WHEN r.report_datetime IS NULL THEN 'Missing Report Time'
            WHEN o.order_datetime IS NULL THEN 'Missing Order Time' END AS data_quality_issue
FROM reports r JOIN exam_orders o ON r.order_id = o.order_id
"""

CLEAN_ROWS_SQL = """
SELECT r.report_id, r.order_id, r.report_datetime, r.critical_finding_flag,
       o.patient_id, o.modality, o.order_datetime, o.location_id, o.attending_physician_id
FROM reports r JOIN exam_orders o ON r.order_id = o.order_id
WHERE r.report_datetime IS NOT NULL AND o.order_datetime IS NOT NULL
"""

NORMALIZE_MODALITY_SQL = f"SELECT order_id, modality, {_group('modality')} AS normalized_modality FROM exam_orders"

LOOKUP_PHYSICIAN_SQL = """
SELECT o.order_id, o.attending_physician_id, p.name AS physician_name
FROM exam_orders o LEFT JOIN physicians p ON o.attending_physician_id = p.physician_id
"""

LOOKUP_LOCATION_SQL = """
SELECT o.order_id, o.location_id, l.location_name
FROM exam_orders o LEFT JOIN locations l ON o.location_id = l.location_id
"""

TURNAROUND_HOURS_SQL = f"""
SELECT r.report_id, r.order_id, {_minutes('r.report_datetime', 'o.order_datetime')} / 60.0 AS turnaround_hrs
FROM reports r JOIN exam_orders o ON r.order_id = o.order_id
WHERE r.report_datetime IS NOT NULL AND o.order_datetime IS NOT NULL
"""

STUDY_VOLUME_SQL = f"""
SELECT modality, location_id, attending_physician_id, CAST(count(*) AS BIGINT) AS total_studies
FROM ({_pairs()}) GROUP BY ALL
"""

MEAN_TURNAROUND_SQL = f"""
SELECT modality, location_id, attending_physician_id, avg(minutes / 60.0) AS avg_turnaround_hrs
FROM ({_pairs()}) GROUP BY ALL
"""

CRITICAL_FINDINGS_SQL = f"""
SELECT modality, location_id, attending_physician_id,
       CAST(count(*) FILTER (WHERE critical_finding_flag) AS BIGINT) AS critical_findings
FROM ({_pairs()}) GROUP BY ALL
"""

SUMMARY_DIFF_VS_PREVIOUS_SQL = f"""
WITH t AS (SELECT modality, location_name, physician_name, total_studies,
                  round(avg_turnaround_hrs, 6) AS avg_turnaround_hrs, critical_findings
           FROM ({_summary_sql(_RECENT)})),
     y AS (SELECT modality, location_name, physician_name, total_studies,
                  round(avg_turnaround_hrs, 6) AS avg_turnaround_hrs, critical_findings
           FROM ({_summary_sql("r.report_datetime BETWEEN TIMESTAMP '2025-12-16 00:00:00' "
                               "AND TIMESTAMP '2025-12-23 00:00:00'")}))
SELECT 'added' AS change, * FROM (SELECT * FROM t EXCEPT ALL SELECT * FROM y)
UNION ALL
SELECT 'removed' AS change, * FROM (SELECT * FROM y EXCEPT ALL SELECT * FROM t)
"""

SUMMARY_ROLLUP_SQL = f"""
SELECT CAST(bit_count(CAST(grouping(modality, location_id, attending_physician_id) AS INTEGER)) AS INTEGER) AS level,
       modality, location_id, attending_physician_id,
       CAST(count(*) AS BIGINT) AS total_studies,
       sum(minutes) / (60.0 * count(*)) AS avg_turnaround_hrs,
       CAST(count(*) FILTER (WHERE critical_finding_flag) AS BIGINT) AS critical_findings
FROM ({_pairs(_RECENT)})
GROUP BY ROLLUP (modality, location_id, attending_physician_id)
"""

BACKFILL_DAILY_SUMMARIES_SQL = f"""
WITH days AS (
  SELECT CAST(unnest(generate_series(CAST(CAST(min(report_datetime) AS DATE) + 1 AS TIMESTAMP),
                                     CAST(CAST(max(report_datetime) AS DATE) + 1 AS TIMESTAMP),
                                     INTERVAL 1 DAY)) AS TIMESTAMP) AS as_of
  FROM reports),
p AS ({_pairs()}),
s AS (
  SELECT days.as_of, p.modality, p.location_id, p.attending_physician_id,
         CAST(count(*) AS BIGINT) AS total_studies,
         sum(minutes) / (60.0 * count(*)) AS avg_turnaround_hrs,
         CAST(count(*) FILTER (WHERE critical_finding_flag) AS BIGINT) AS critical_findings
  FROM p JOIN days ON p.report_datetime BETWEEN days.as_of - INTERVAL 7 DAY AND days.as_of
  GROUP BY ALL)
SELECT s.as_of, s.modality, l.location_name, ph.name AS physician_name, s.total_studies,
       s.avg_turnaround_hrs, s.critical_findings
FROM s LEFT JOIN physicians ph ON s.attending_physician_id = ph.physician_id
LEFT JOIN locations l ON s.location_id = l.location_id
"""
