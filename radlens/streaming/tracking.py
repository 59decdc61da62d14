"""Watching orders and critical results while their events arrive.

Both jobs keep their state in ``<output_dir>/checkpoint`` and their results as a
change log at ``<output_dir>/changes``. A query that was stopped goes on where it
stood: nothing is lost, and nothing is delivered twice.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import UTC, datetime, timedelta

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from radlens.functions.dates import wall_clock_micros, wall_clock_to_instant
from radlens.session import job_folder, run_folder
from radlens.sources.readers import read_stream
from radlens.streaming.changelog import current_view, read_changes, run_to_completion, write_batch

AVAILABLE_NOW = {"availableNow": True}
KEEP_DAYS = 90  # that a settled report stays in the state, for events that come late

_MINUTE = 60_000_000
_DAY = 24 * 60 * _MINUTE
#: Micros of the earliest signing and acknowledgement, of the signing that the standing alert names, and when to forget it all.
_WATCHED = "signed long, acknowledged long, alerted long, kept long"
_CHANGES = T.StructType([T.StructField("report_id", T.LongType()), T.StructField("signed", T.LongType())])


_CLOCK = "told_at timestamp_ntz"


def tell_time(spark: SparkSession, output_dir: str, at: datetime | None = None) -> None:
    """Tell a running query that the clock stands at ``at``, by default now in UTC, so that limits pass while nothing comes in."""
    now = at or datetime.now(UTC).replace(tzinfo=None)
    (spark.createDataFrame([(now,)], _CLOCK).coalesce(1).write.mode("append").parquet(f"{output_dir}/clock"))


def _watch(limit: int) -> Callable[[tuple, Iterator[pd.DataFrame], GroupState], Iterator[pd.DataFrame]]:
    """Per report: raise, move or take back its alert when that changes."""
    def least(*values) -> int | None:
        known = [int(v) for v in values if v is not None and not pd.isna(v)]
        return min(known, default=None)

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if key[0] is None:  # ticks of the clock
            return
        signed, acknowledged, alerted, kept = state.get if state.exists else (None,) * 4
        now = state.getCurrentWatermarkMs() * 1000
        for events in batches:
            signed, acknowledged = least(signed, events["signed"].min()), least(acknowledged, events["acknowledged"].min())
            kept = None
        if kept is not None and now >= kept:
            state.remove()
            return
        due = None if signed is None else signed + limit
        overdue = due is not None and now >= due and (acknowledged is None or acknowledged > due)
        if (signed if overdue else None) != alerted:
            alerted = signed if overdue else None
            yield pd.DataFrame({"report_id": [key[0]], "signed": pd.array([alerted], "Int64")})
        waits = due is not None and due > now
        kept = None if waits else now + KEEP_DAYS * _DAY
        state.update((signed, acknowledged, alerted, kept))
        state.setTimeoutTimestamp((due if waits else kept) // 1000 + 1)
    return run


def start_critical_result_alerts(spark: SparkSession, source_dir: str, output_dir: str, minutes_limit: int = 60,
                                 max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start watching critical reports.

    The state holds one row per critical report, with a timer for the moment at
    which its acknowledgement is due by the clock, read as UTC. The clock is the
    time at which rows arrive; :func:`tell_time` moves it while none do. An
    acknowledgement given in time but delivered late takes its alert back.
    """
    tell_time(spark, output_dir)
    reports = (read_stream(spark, source_dir, "reports", max_files_per_trigger)
               .where(F.col("critical_finding_flag") & F.col("report_datetime").isNotNull())
               .select("report_id", wall_clock_micros("report_datetime").alias("signed"), F.lit(None).cast("long").alias("acknowledged")))
    answers = (read_stream(spark, source_dir, "critical_notifications", max_files_per_trigger).where("acknowledged_at IS NOT NULL")
               .select("report_id", F.lit(None).cast("long").alias("signed"), wall_clock_micros("acknowledged_at").alias("acknowledged")))
    nothing = F.lit(None).cast("long")
    ticks = spark.readStream.schema(_CLOCK).parquet(f"{output_dir}/clock").select(
        nothing.alias("report_id"), nothing.alias("signed"), nothing.alias("acknowledged"))
    events = reports.unionByName(answers).unionByName(ticks).withColumn("arrived", F.current_timestamp()).withWatermark("arrived", "0 seconds")
    alerts = events.groupBy("report_id").applyInPandasWithState(
        _watch(minutes_limit * _MINUTE), _CHANGES, _WATCHED, "update", GroupStateTimeout.EventTimeTimeout)
    return (alerts.writeStream.queryName("critical_result_alerts").outputMode("update")
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .foreachBatch(write_batch(f"{output_dir}/changes")).trigger(**(trigger or AVAILABLE_NOW)).start())


def standing_alerts(spark: SparkSession, output_dir: str, minutes_limit: int = 60) -> DataFrame:
    """Alerts raised and not taken back, as of the last completed micro-batch."""
    changes = read_changes(spark, f"{output_dir}/changes", _CHANGES)
    day = F.date_from_unix_date(F.floor(F.col("signed") / _DAY).cast("int")).cast("timestamp_ntz")
    at = day + F.make_dt_interval(secs=(F.pmod("signed", F.lit(_DAY)) / F.lit(1_000_000)).cast("decimal(18,6)"))
    return (current_view(changes, ["report_id"]).where("signed IS NOT NULL")
            .select("report_id", at.alias("signed_at"), (at + F.lit(timedelta(minutes=minutes_limit))).alias("due_at")))


def critical_result_alerts(spark: SparkSession, source_dir: str, output_dir: str | None = None, minutes_limit: int = 60,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """One alert for every critical report that nobody acknowledged in time: process what has arrived, return them."""
    out = output_dir or job_folder(spark, "critical_result_alerts", source_dir, minutes_limit=minutes_limit)
    run_to_completion(start_critical_result_alerts(spark, source_dir, out, minutes_limit, max_files_per_trigger))
    return standing_alerts(spark, out, minutes_limit)


TRACKED = T.StructType([
    T.StructField("order_id", T.LongType()), T.StructField("modality", T.StringType()), T.StructField("location_id", T.LongType()),
    T.StructField("order_datetime", T.TimestampNTZType()), T.StructField("report_id", T.LongType()),
    T.StructField("report_datetime", T.TimestampNTZType())])
LAST_TICK = -(1 << 62)  # keys up to here are ticks of the clock among the orders and reports


def start_order_tracking(spark: SparkSession, source_dir: str, output_dir: str, days_limit: int = 30, late_days: int = 30,
                         max_files_per_trigger: int | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Start matching orders and reports, both as streams.

    The state holds orders and reports whose counterpart may still come: those
    no more than ``days_limit`` and ``late_days`` behind the latest times seen on
    both streams. An order that leaves it without a match is delivered as unreported.
    """
    tell_time(spark, output_dir, datetime(1970, 1, 1))
    clock = spark.readStream.schema(_CLOCK).parquet(f"{output_dir}/clock")

    def with_clock(rows: DataFrame, key: str, side: int, time: str, event: str) -> DataFrame:
        """Ticks have keys that match nothing but look like any other to the optimizer, whose filters would keep them from the watermark."""
        known = {key: F.lit(LAST_TICK - side) - 2 * wall_clock_micros("told_at"), time: F.col("told_at")}
        ticks = clock.select(*[known.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name) for f in rows.schema])
        return rows.unionByName(ticks).withColumn(event, wall_clock_to_instant(time)).withWatermark(event, f"{late_days} days")
    orders = with_clock(read_stream(spark, source_dir, "exam_orders", max_files_per_trigger).where("order_datetime IS NOT NULL")
                        .select("order_id", "modality", "location_id", "order_datetime"), "order_id", 0, "order_datetime", "ordered")
    reports = with_clock(read_stream(spark, source_dir, "reports", max_files_per_trigger).where("report_datetime IS NOT NULL")
                         .select(F.col("order_id").alias("reported_order"), "report_id", "report_datetime"),
                         "reported_order", 1, "report_datetime", "reported")
    limit = F.expr(f"INTERVAL {int(days_limit)} DAYS")
    near = F.col("reported").between(F.col("ordered") - limit, F.col("ordered") + limit)
    matched = orders.join(reports, (F.col("order_id") == F.col("reported_order")) & near, "leftOuter").select(*TRACKED.names)
    write = write_batch(f"{output_dir}/changes")

    def deliver(batch: DataFrame, batch_id: int) -> None:
        write(batch.where(F.col("order_id") > LAST_TICK), batch_id)

    return (matched.writeStream.queryName("live_order_tracking").outputMode("append")
            .option("checkpointLocation", f"{output_dir}/checkpoint")
            .foreachBatch(deliver).trigger(**(trigger or AVAILABLE_NOW)).start())


def tracked_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """Matches and unreported orders delivered so far."""
    return read_changes(spark, f"{output_dir}/changes", TRACKED).drop("batch_id")


def live_order_tracking(spark: SparkSession, source_dir: str, output_dir: str | None = None, days_limit: int = 30,
                        late_days: int = 30, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every order with its reports, or without one: process what has arrived, let all limits pass, return the rows.

    This ends the tracking in ``output_dir``, by default a folder of its own;
    use :func:`start_order_tracking` to keep it open.
    """
    out = output_dir or run_folder(spark, "live_order_tracking", source_dir)
    run_to_completion(start_order_tracking(spark, source_dir, out, days_limit, late_days, max_files_per_trigger))
    tell_time(spark, out, datetime(9999, 1, 1))
    run_to_completion(start_order_tracking(spark, source_dir, out, days_limit, late_days, max_files_per_trigger))
    return tracked_orders(spark, out)


# ---------------------------------------------------------------- reference SQL (DuckDB)

CRITICAL_RESULT_ALERTS_SQL = """
WITH signed AS (SELECT report_id, min(report_datetime) AS signed_at FROM reports
                WHERE critical_finding_flag AND report_datetime IS NOT NULL GROUP BY ALL)
SELECT report_id, signed_at, signed_at + INTERVAL 60 MINUTES AS due_at FROM signed
WHERE report_id NOT IN (SELECT s.report_id FROM signed s JOIN critical_notifications n ON s.report_id = n.report_id
                        WHERE n.acknowledged_at <= s.signed_at + INTERVAL 60 MINUTES)
"""

LIVE_ORDER_TRACKING_SQL = """
SELECT o.order_id, o.modality, o.location_id, o.order_datetime, r.report_id, r.report_datetime
FROM exam_orders o LEFT JOIN reports r ON o.order_id = r.order_id
     AND r.report_datetime BETWEEN o.order_datetime - INTERVAL 720 HOURS AND o.order_datetime + INTERVAL 720 HOURS
WHERE o.order_datetime IS NOT NULL
"""
