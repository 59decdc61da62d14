"""Where the department has to wait: scanners, open orders, time to report, and each order's journey."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from radlens.functions.dates import ntz_literal, wall_clock_micros
from radlens.functions.modality import normalize_modality
from radlens.functions.timing import hours_between_exact, minutes_between_exact, turnaround_minutes
from radlens.plans.common import as_datetime
from radlens.plans.sql_fragments import modality_group as _group, turnaround_minutes as _minutes
from radlens.session import run_folder
from radlens.sources.readers import read_table, read_tables

EVENTS = ("ordered", "scanned", "reported", "notified", "acknowledged")


def scanner_busy_periods(spark: SparkSession, source_dir: str, gap_minutes: int = 60) -> DataFrame:
    """Runs of scans without a pause of more than ``gap_minutes``, and the idle time before each.

    A scanner's log is first split within every day, and only the parts' ends are
    then lined up over the whole log, so a busy scanner is shared by many tasks.
    """
    scans = (read_table(spark, source_dir, "acquisitions").where("scanner_id IS NOT NULL AND acquired_at IS NOT NULL")
             .select("scanner_id", "study_id", "acquired_at", F.to_date("acquired_at").alias("day")).distinct())
    of_day = Window.partitionBy("scanner_id", "day").orderBy("acquired_at")
    pause = minutes_between_exact("acquired_at", F.lag("acquired_at").over(of_day)) > gap_minutes
    parted = scans.withColumn("opens", F.coalesce(pause, F.lit(True)).cast("int")).withColumn("part", F.sum("opens").over(of_day))
    parts = parted.groupBy("scanner_id", "day", "part").agg(F.min("acquired_at").alias("first"), F.max("acquired_at").alias("last"))
    of_scanner = Window.partitionBy("scanner_id").orderBy("first")
    before = F.lag("last").over(of_scanner)
    lined = parts.withColumn("before", before).withColumn("opens", F.coalesce(minutes_between_exact("first", "before") > gap_minutes, F.lit(True)))
    started = F.max(F.when(F.col("opens"), F.struct("first", "before"))).over(of_scanner)
    periods = lined.select("scanner_id", "day", "part", started.alias("start"), "last")
    studies = (parted.join(periods, ["scanner_id", "day", "part"]).select("scanner_id", "start", "study_id").distinct()
               .groupBy("scanner_id", "start").agg(F.count(F.lit(1)).alias("studies")))
    ends = periods.groupBy("scanner_id", "start").agg(F.max("last").alias("last_scan_at"))
    return ends.join(studies, ["scanner_id", "start"]).select(
        "scanner_id", F.col("start.first").alias("started_at"), "last_scan_at", "studies",
        hours_between_exact("start.first", "start.before").alias("idle_hours_before"))


def open_order_peaks(spark: SparkSession, source_dir: str, days_limit: int = 7) -> DataFrame:
    """Per site, the most orders that waited for a report at one moment, and the first such moment.

    Openings and closings are summed per day; a running sum over the days gives
    every day its start, from which it is swept by itself. A site's days are
    shared by many tasks.
    """
    orders, reports = read_tables(spark, source_dir, "exam_orders", "reports")
    first = reports.where("report_datetime IS NOT NULL").groupBy("order_id").agg(F.min("report_datetime").alias("reported"))
    placed = orders.where("order_datetime IS NOT NULL").select("order_id", "location_id", "order_datetime").distinct()
    end = F.least("reported", F.col("order_datetime") + F.lit(timedelta(days=days_limit)))
    waits = placed.join(first, "order_id", "left").withColumn("end", end).where("end > order_datetime")
    steps = waits.select("location_id", F.explode(F.array(F.struct(F.col("order_datetime").alias("at"), F.lit(1).alias("step")),
                                                          F.struct(F.col("end").alias("at"), F.lit(-1).alias("step")))).alias("e"))
    moments = (steps.groupBy("location_id", "e.at").agg(F.sum("e.step").alias("step")).withColumn("day", F.to_date("at")))
    days = moments.groupBy("location_id", "day").agg(F.sum("step").alias("step"))
    earlier = Window.partitionBy("location_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    starts = days.select(F.col("location_id").alias("site"), F.col("day").alias("of_day"), F.coalesce(F.sum("step").over(earlier), F.lit(0)).alias("start"))
    within = F.sum("step").over(Window.partitionBy("location_id", "day").orderBy("at"))
    swept = (moments.withColumn("within", within)
             .join(starts, F.col("location_id").eqNullSafe(F.col("site")) & (F.col("day") == F.col("of_day")))
             .withColumn("open", F.col("start") + F.col("within")))
    top = F.max(F.struct("open", (-wall_clock_micros("at")).alias("early"), "at"))
    return (swept.groupBy("location_id").agg(top.alias("top"))
            .select("location_id", F.col("top.open").alias("peak_orders"), F.col("top.at").alias("peak_at")))


def time_to_report_curve(spark: SparkSession, source_dir: str, as_of: object = None) -> DataFrame:
    """Per modality group and hour since the order, the share of orders that is still unreported.

    The product-limit (Kaplan-Meier) estimate: orders still open at ``as_of`` count
    as waiting up to their age and not as reported. The curve is computed from one
    row per modality group and hour.
    """
    orders, reports = read_tables(spark, source_dir, "exam_orders", "reports")
    now = ntz_literal(as_datetime(as_of))
    first = reports.where(F.col("report_datetime") <= now).groupBy("order_id").agg(F.min("report_datetime").alias("reported_at"))
    placed = orders.where(F.col("order_datetime") <= now).select(
        "order_id", normalize_modality("modality").alias("modality"), "order_datetime").distinct()
    minutes = turnaround_minutes(F.coalesce("reported_at", now), F.col("order_datetime"))
    hours = (placed.join(first, "order_id", "left")
             .groupBy("modality", F.greatest(F.floor(minutes / 60), F.lit(0)).cast("int").alias("hour"))
             .agg(F.count(F.lit(1)).alias("ended"), F.count("reported_at").alias("reported")))
    later = Window.partitionBy("modality").orderBy("hour").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("modality").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return (hours.withColumn("waiting", F.sum("ended").over(later)).where("reported > 0")
            .select("modality", "hour", "waiting", "reported",
                    F.product(1 - F.col("reported") / F.col("waiting")).over(so_far).alias("unreported_share")))


def order_event_log(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Every order's events from order to acknowledged result, numbered by time; written as a table and read back."""
    orders, scans, reports, notices = read_tables(spark, source_dir, "exam_orders", "acquisitions", "reports", "critical_notifications")
    notified = notices.join(reports.select("report_id", "order_id").distinct(), "report_id")
    sources = [(orders, "order_datetime"), (scans, "acquired_at"), (reports, "report_datetime"), (notified, "notified_at"), (notified, "acknowledged_at")]
    events = None
    for place, (table, time) in enumerate(sources):
        rows = table.where(F.col(time).isNotNull()).select("order_id", F.lit(place).alias("place"), F.col(time).alias("happened_at"))
        events = rows if events is None else events.unionByName(rows)
    placed = orders.select("order_id", "location_id", "modality").distinct()
    journey = Window.partitionBy("order_id").orderBy("happened_at", "place")
    log = events.distinct().join(placed, "order_id").select(
        "order_id", F.row_number().over(journey).alias("event_no"), F.element_at(F.array(*map(F.lit, EVENTS)), F.col("place") + 1).alias("event"),
        "happened_at", hours_between_exact("happened_at", F.lag("happened_at").over(journey)).alias("hours_since_previous"), "location_id", "modality")
    out = output_dir or run_folder(spark, "order_event_log", source_dir)
    log.write.parquet(out)
    return spark.read.schema(log.schema).parquet(out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

SCANNER_BUSY_PERIODS_SQL = """
WITH scans AS (SELECT scanner_id, study_id, acquired_at, lag(acquired_at) OVER (PARTITION BY scanner_id ORDER BY acquired_at) AS before
               FROM acquisitions WHERE scanner_id IS NOT NULL AND acquired_at IS NOT NULL),
     marked AS (SELECT *, count(*) FILTER (WHERE before IS NULL OR acquired_at - before > INTERVAL 60 MINUTES)
                          OVER (PARTITION BY scanner_id ORDER BY acquired_at) AS period FROM scans),
     periods AS (SELECT scanner_id, period, min(acquired_at) AS started_at, max(acquired_at) AS last_scan_at,
                        count(DISTINCT study_id) AS studies FROM marked GROUP BY ALL)
SELECT scanner_id, started_at, last_scan_at, studies,
       date_diff('microsecond', lag(last_scan_at) OVER (PARTITION BY scanner_id ORDER BY started_at), started_at) / 3.6e9 AS idle_hours_before
FROM periods
"""

OPEN_ORDER_PEAKS_SQL = """
WITH first AS (SELECT order_id, min(report_datetime) AS reported FROM reports GROUP BY ALL),
     waits AS (SELECT DISTINCT o.order_id, location_id, order_datetime AS opens,
                      least(coalesce(reported, order_datetime + INTERVAL 168 HOURS), order_datetime + INTERVAL 168 HOURS) AS closes
               FROM exam_orders o LEFT JOIN first f ON o.order_id = f.order_id WHERE order_datetime IS NOT NULL),
     steps AS (SELECT location_id, opens AS moment, 1 AS step FROM waits WHERE closes > opens
               UNION ALL SELECT location_id, closes, -1 FROM waits WHERE closes > opens),
     swept AS (SELECT location_id, moment, sum(sum(step)) OVER (PARTITION BY location_id ORDER BY moment) AS open
               FROM steps GROUP BY location_id, moment)
SELECT location_id, CAST(open AS BIGINT) AS peak_orders, moment AS peak_at FROM swept
QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY open DESC, moment) = 1
"""

TIME_TO_REPORT_CURVE_SQL = f"""
WITH first AS (SELECT order_id, min(report_datetime) AS reported_at FROM reports
               WHERE report_datetime <= TIMESTAMP '2025-12-24' GROUP BY ALL),
     ends AS (SELECT DISTINCT o.order_id, {_group('modality')} AS modality, order_datetime, reported_at,
                     coalesce(reported_at, TIMESTAMP '2025-12-24') AS ended
              FROM exam_orders o LEFT JOIN first f ON o.order_id = f.order_id WHERE order_datetime <= TIMESTAMP '2025-12-24'),
     hours AS (SELECT modality, greatest(0, floor({_minutes('ended', 'order_datetime')} / 60))::INT AS hour, count(*) AS ended, count(reported_at) AS reported
               FROM ends GROUP BY ALL),
     waiting AS (SELECT *, CAST(sum(ended) OVER (PARTITION BY modality ORDER BY hour DESC) AS BIGINT) AS waiting FROM hours)
SELECT modality, hour, waiting, reported,
       product(1 - reported / waiting) OVER (PARTITION BY modality ORDER BY hour) AS unreported_share
FROM waiting WHERE reported > 0
"""

ORDER_EVENT_LOG_SQL = """
WITH notified AS (SELECT r.order_id, n.notified_at, n.acknowledged_at FROM critical_notifications n JOIN reports r ON n.report_id = r.report_id),
     events AS (SELECT order_id, 1 AS place, 'ordered' AS event, order_datetime AS happened_at FROM exam_orders
                UNION SELECT order_id, 2, 'scanned', acquired_at FROM acquisitions
                UNION SELECT order_id, 3, 'reported', report_datetime FROM reports
                UNION SELECT order_id, 4, 'notified', notified_at FROM notified
                UNION SELECT order_id, 5, 'acknowledged', acknowledged_at FROM notified)
SELECT e.order_id, CAST(row_number() OVER journey AS INT) AS event_no, event, happened_at,
       date_diff('microsecond', lag(happened_at) OVER journey, happened_at) / 3.6e9 AS hours_since_previous, location_id, modality
FROM events e JOIN (SELECT DISTINCT order_id, location_id, modality FROM exam_orders) o ON e.order_id = o.order_id
WHERE happened_at IS NOT NULL WINDOW journey AS (PARTITION BY e.order_id ORDER BY happened_at, place)
"""
