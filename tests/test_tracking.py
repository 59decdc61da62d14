"""Alerts and order tracking while files arrive one by one, with stops in between."""

import os
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from radlens.sources.schemas import SCHEMAS
from radlens.streaming import tracking

from tests.conftest import write_tables

T = datetime(2025, 3, 1, 8)


def minutes(n):
    return T + timedelta(minutes=n)


def arrive(spark, folder, table, number, rows):
    pq.write_table(spark.createDataFrame(rows, SCHEMAS[table]).toArrow(), f"{folder}/{table}-{number}.parquet")


@pytest.fixture()
def feed(spark, workdir):
    return write_tables(spark, f"{workdir}/src", {})


def test_alerts_follow_late_events_and_restarts(spark, feed, workdir):
    out = f"{workdir}/out"

    def alerts():
        found = tracking.critical_result_alerts(spark, feed, out).collect()
        return {r.report_id: (r.signed_at, r.due_at) for r in found} if len({r.report_id for r in found}) == len(found) else found
    arrive(spark, feed, "reports", 1, [(1, 1, minutes(0), True, ""), (2, 1, minutes(0), True, ""), (3, 1, minutes(0), False, ""),
                                       (4, 1, None, True, ""), (5, 1, datetime(2999, 1, 1), True, ""), (1, 1, minutes(9), True, "")])
    arrive(spark, feed, "critical_notifications", 1, [(2, minutes(5), minutes(60)), (1, minutes(5), None)])
    assert alerts() == {1: (minutes(0), minutes(60))}  # 5 isn't due before the year 2999
    assert alerts() == {1: (minutes(0), minutes(60))}
    # answered too late; an answer in time that comes late; an earlier signing that makes an answer too late
    arrive(spark, feed, "critical_notifications", 2, [(1, minutes(70), minutes(61)), (6, None, minutes(-10))])
    arrive(spark, feed, "reports", 2, [(2, 1, minutes(-1), True, ""), (6, 1, minutes(0), True, "")])
    assert alerts() == {1: (minutes(0), minutes(60)), 2: (minutes(-1), minutes(59))}
    arrive(spark, feed, "critical_notifications", 3, [(1, None, minutes(60))])
    assert alerts() == {2: (minutes(-1), minutes(59))}


def test_orders_meet_their_reports_across_restarts(spark, feed, workdir):
    out = f"{workdir}/out"
    days = timedelta(days=30)
    arrive(spark, feed, "exam_orders", 1, [(i, 1, "CT", minutes(i), 7, 1) for i in range(1, 5)] + [(9, 1, "CT", None, 7, 1)])
    arrive(spark, feed, "reports", 1, [(10, 1, minutes(50), False, ""), (10, 1, minutes(50), False, ""), (50, 5, minutes(1), False, ""),
                                       (20, 2, minutes(2) + days, False, ""), (30, 3, minutes(4) + days, False, ""), (11, 1, None, False, "")])
    tracking.run_to_completion(tracking.start_order_tracking(spark, feed, out))
    so_far = sorted((r.order_id, r.report_id) for r in tracking.tracked_orders(spark, out).collect())
    assert so_far == [(1, 10), (1, 10), (2, 20)]
    arrive(spark, feed, "exam_orders", 2, [(5, 1, "MR", minutes(0), None, 1)])  # after its report
    got = tracking.live_order_tracking(spark, feed, out).collect()
    assert sorted((r.order_id, r.report_id or 0) for r in got) == [(1, 10), (1, 10), (2, 20), (3, 0), (4, 0), (5, 50)]
    assert next(tuple(r) for r in got if r.order_id == 5) == (5, "MR", None, minutes(0), 50, minutes(1))


def test_order_tracking_on_empty_tables(spark, feed):
    assert os.listdir(feed) and tracking.live_order_tracking(spark, feed).count() == 0
    assert tracking.critical_result_alerts(spark, feed).count() == 0
