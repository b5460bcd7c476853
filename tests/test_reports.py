"""Report rules on hand-written rows: empty inputs, repeats and placeholders."""

from __future__ import annotations

import datetime as dt

from paxtrail.operators import aggregates as agg
from tests.helpers import raw_rows

DAY = dt.date(2024, 1, 15)
RUN = dt.datetime(2024, 2, 1)


def test_empty_inputs(spark):
    bookings = raw_rows(spark, "bookings", [])
    boardings = raw_rows(spark, "boardings", [])
    assert agg.daily_passengers(bookings, DAY, RUN).count() == 0
    vol = agg.daily_feed_volume({"bookings": bookings, "boardings": boardings}, DAY, RUN).collect()
    assert sorted((r["feed"], r["rows"]) for r in vol) == [("boardings", 0), ("bookings", 0)]
    assert agg.batch_feed_volume({"bookings": bookings}, dt.datetime(2024, 1, 1), RUN).count() == 0
    m = agg.monthly_departures(boardings, "202401", RUN).collect()
    assert [(r["id"], r["departures"]) for r in m] == [("202401", 0)]


def test_passengers_and_destinations_count_differently(spark):
    doc = "1" * 18
    rows = [{"rowkey": "b1", "zjhm": doc, "flightNo": "ZZ1", "flightDate": "15JAN24", "ddjcdm": "A1"},
            {"rowkey": "b2", "zjhm": doc, "flightNo": "ZZ1", "flightDate": "15jan24", "ddjcdm": "A1"},
            {"rowkey": "b2", "zjhm": doc, "flightNo": "ZZ1", "flightDate": "15jan24", "ddjcdm": "A1"},
            {"rowkey": "b3", "zjhm": "bad", "flightNo": "ZZ1", "flightDate": "15JAN24", "ddjcdm": "A1"},
            {"rowkey": "b4", "zjhm": None, "flightNo": "ZZ1", "flightDate": "15JAN24"}]
    bookings = raw_rows(spark, "bookings", rows)
    p = agg.daily_passengers(bookings, DAY, RUN).collect()
    assert [(r["id"], r["passengers"]) for r in p] == [("2024-01-15", 1)]
    facilities = raw_rows(spark, "facilities", [{"rowkey": "f1", "jcszdm": "A1", "sfxzqh": "11", "sfm": "P"}])
    d = agg.daily_destinations(bookings, facilities, DAY, RUN).collect()
    assert [(r["id"], r["bookings"]) for r in d] == [("112024-01-15", 2)]


def test_feed_volume_days_fill_zeros(spark):
    bookings = raw_rows(spark, "bookings", [{"rowkey": "b1", "xtLrsj": "2024-01-02 10:00:00.0"},
                                            {"rowkey": "b1", "xtLrsj": "2024-01-02 10:00:00.0"},
                                            {"rowkey": "b2", "xtLrsj": "junk"}])
    out = agg.daily_feed_volume_all_days({"bookings": bookings}, dt.date(2024, 1, 1), dt.date(2024, 1, 3))
    assert sorted((str(r["period"]), r["rows"]) for r in out.collect()) == [
        ("2024-01-01", 0), ("2024-01-02", 2), ("2024-01-03", 0)]


def test_approx_passengers_within_five_percent_of_exact(spark, sf001):
    from paxtrail.plans import reports
    approx = {r["id"]: r["passengers_estimate"] for r in reports.approx_daily_passengers(spark, sf001).collect()}
    exact = {r["id"]: r["passengers"] for r in reports.daily_passengers_all_days(spark, sf001).collect()}
    assert set(approx) == set(exact)
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.05 * n, day
