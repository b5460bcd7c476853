"""Parsing, keys and labels on hand-written values, odd ones included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from paxtrail.functions import (alert_key, audit_time, colon_time, event_time, flight_date,
                                gender_label, journey_key, valid_document)
from paxtrail.operators.aggregates import flight_day_literals


def test_flight_date_forms(spark):
    cases = {"15JAN24": dt.date(2024, 1, 15), "15Jan24": dt.date(2024, 1, 15),
             "15jan24": dt.date(2024, 1, 15), "5JAN24": dt.date(2024, 1, 5),
             "29FEB24": dt.date(2024, 2, 29), "31FEB24": None, "00JAN24": None, "": None,
             "N/A": None, "2024-01-15": None, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "d string")
    got = {r["d"]: r["p"] for r in df.select("d", flight_date("d").alias("p")).collect()}
    assert got == cases


def test_audit_and_event_times(spark):
    df = spark.createDataFrame([("2024-01-15 07:45:02.0", "20240115083000"),
                                ("2024-02-30 00:00:00", "20240230083000"),
                                ("junk", "2024011508300"), (None, None)], "a string, e string")
    got = [(r[0], r[1]) for r in df.select(audit_time("a"), event_time("e")).collect()]
    assert got[0] == (dt.datetime(2024, 1, 15, 7, 45, 2), dt.datetime(2024, 1, 15, 8, 30))
    assert got[1:] == [(None, None)] * 3


def test_valid_document(spark):
    df = spark.createDataFrame([("N1",), ("n1",), ("1" * 17,), ("1" * 18,), (None,), (" " + "1" * 17,)],
                               "d string")
    kept = [r["d"] for r in df.where(valid_document("d")).collect()]
    assert sorted(kept) == sorted(["N1", "1" * 18, " " + "1" * 17])


def test_keys_are_null_when_a_part_is_null(spark):
    df = spark.createDataFrame([("n1", "zz101", "15jan24", "ZZ101-15JAN24"),
                                (None, "ZZ101", "15JAN24", None)], "d string, f string, fd string, ref string")
    r = df.select(journey_key("d", "f", "fd").alias("k"), alert_key("d", "ref").alias("a")).collect()
    assert r[0]["k"] == "N1ZZ10115JAN24" and r[0]["a"] == "N1ZZ10115JAN24"
    assert r[1]["k"] is None and r[1]["a"] is None


def test_colon_time_and_gender(spark):
    df = spark.createDataFrame([("0745", "M"), ("", "F"), (None, "C"), ("930", "m"), ("1200", None)],
                               "t string, g string")
    got = [(r[0], r[1]) for r in df.select(colon_time("t"), gender_label("g")).collect()]
    assert got == [("07:45", "男性"), (":", "女性"), (None, "儿童"), ("93:0", ""), ("12:00", "")]


def test_day_literals_cover_every_spelling(spark):
    lits = flight_day_literals(dt.date(2024, 3, 5))
    assert {"05MAR24", "5MAR24", "5mar24", "05Mar24"} <= set(lits)
    df = spark.createDataFrame([(x,) for x in lits], "d string")
    assert df.where(flight_date("d") == F.lit(dt.date(2024, 3, 5))).count() == len(lits)


def test_flight_days_filter_keeps_unreadable_dates_only_when_asked(spark):
    from paxtrail.operators.aggregates import on_flight_days
    df = spark.createDataFrame([("15JAN24",), ("5jan24",), ("16JAN24",), ("31FEB24",), (None,)], "d string")
    picked = {r["d"] for r in df.where(on_flight_days("d", [dt.date(2024, 1, 15)])).collect()}
    assert picked == {"15JAN24"}
    picked = {r["d"] for r in df.where(on_flight_days("d", [dt.date(2024, 1, 5), None])).collect()}
    assert picked == {"5jan24", "31FEB24", None}
