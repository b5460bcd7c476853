"""Physical plan shape: built-in expressions only, pushed-down filters, bounded
broadcasts and a single shuffle per stitch input."""

from __future__ import annotations

import datetime as dt
from paxtrail.plans import feeds, journeys, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_ingest_window_reaches_the_scan(spark, sf001):
    plan = _plan(feeds.ingest_window(spark, sf001))
    assert "PushedFilters: [IsNotNull(xtLrsj), GreaterThanOrEqual(xtLrsj" in plan


def test_daily_report_pushes_the_day_spellings(spark, sf001):
    plan = _plan(reports.daily_passengers_all_days(spark, sf001))
    assert "ReadSchema: struct<rowkey:string,zjhm:string,flightNo:string,flightDate:string>" in plan
    day_plan = _plan(reports.checked_in_not_boarded(spark, sf001))
    assert "In(flightDate" in day_plan or "flightDate IN" in day_plan


def test_lookups_are_broadcast(spark, sf001):
    plan = _plan(journeys.enrich_booking_routes(spark, sf001))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_lookups_over_the_bound_are_not_broadcast(spark):
    from paxtrail.operators.lookups import sized_broadcast
    from paxtrail.sources.tables import bounded_broadcast
    dim = spark.createDataFrame([(str(i), "x") for i in range(5)], "code string, label string")
    assert sized_broadcast(dim, max_rows=2, max_bytes=1) is dim
    assert sized_broadcast(dim, max_rows=10, max_bytes=1) is not dim
    assert bounded_broadcast(dim, max_bytes=1) is dim
    assert bounded_broadcast(dim) is not dim


def test_mirror_rows_are_dealt_before_repeats_are_folded(spark, sf001):
    from paxtrail.plans.mirrors import mirror_rows
    from paxtrail.sources.feeds import read_feed
    plan = _plan(mirror_rows("checkins", read_feed(spark, sf001, "checkins")))
    assert plan.count("Exchange") == 1 and plan.rindex("Aggregate") < plan.index("Exchange")
