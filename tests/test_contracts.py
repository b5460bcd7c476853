"""Keys that meet across flight days, reruns of emptied days, and errors that must reach the caller."""

from __future__ import annotations

import datetime as dt

import pytest

from paxtrail.functions import flight_date, key_group
from paxtrail.plans import journeys, reports
from paxtrail.sources.feeds import scan_published
from paxtrail.sources.schemas import STAGE_FEEDS, VOLUME_FEEDS
from paxtrail.sources.tables import append_to_catalog, new_scratch_path, read_published, upsert_by_id, write_table
from tests.helpers import raw_rows, rows_of

DOCUMENT = "N00000001"  # made up


@pytest.fixture(scope="module")
def root(spark):
    """Made-up feeds: a booking and check-in of CA121 on 5 March, and a boarding of CA12 on 15 March with the same key."""
    folder = new_scratch_path(spark, "feeds")
    live = {"xtLrsj": "2024-03-01 00:00:00", "xtZxbz": "0"}
    rows = {
        "bookings": [{"rowkey": "b", "zjhm": DOCUMENT, "flightNo": "CA121", "flightDate": "5MAR24", **live}],
        "checkins": [{"rowkey": "c", "cNumber": DOCUMENT, "flightNo": "CA121", "flightDate": "5MAR24", **live}],
        "boardings": [{"rowkey": "g", "cNumber": DOCUMENT, "flightNo": "CA12", "flightDate": "15MAR24", **live, "xtLrsj": "2024-03-20 00:00:00"}],
        "alerts": [{"rowkey": "a", "zjhm": DOCUMENT, "flate": "CA121-5MAR24", "sjly": "布控", **live}],
    }
    for feed in {*VOLUME_FEEDS, *STAGE_FEEDS.values(), "dict_items", "facilities", "run_log"}:
        raw_rows(spark, feed, rows.get(feed, [])).write.parquet(f"{folder}/{feed}.parquet")
    return folder


def test_groups_come_from_the_key(spark):
    rows = spark.createDataFrame([("XCA1215MAR24", None), ("XCA12N/A", dt.date(2024, 3, 5)), (None, dt.date(2024, 3, 15)), (None, None)], "k string, d date")
    assert [r[0] for r in rows.select(key_group("k", "d")).collect()] == ["5MAR24", "other", "5MAR24", "other"]
    assert journeys.day_group(dt.date(2024, 3, 15)) == "5MAR24"


def test_flight_dates_have_one_or_two_digits(spark):
    rows = spark.createDataFrame([("015JAN24",), ("5Jan24",), ("15JAN24",)], "d string")
    assert [r[0] for r in rows.select(flight_date("d")).collect()] == [None, dt.date(2024, 1, 5), dt.date(2024, 1, 15)]


def test_an_emptied_day_is_cleared(spark, root):
    target, day = new_scratch_path(spark, "report"), dt.date(2024, 3, 5)
    assert reports.daily_passengers(spark, root, day, target=target).count() == 1
    other = reports.daily_flights(spark, root, day, target=f"{target}-flights")
    empty = new_scratch_path(spark, "empty")
    for feed in ("bookings", "dict_items", "facilities"):
        raw_rows(spark, feed, []).write.parquet(f"{empty}/{feed}.parquet")
    assert other.count() == 1
    assert reports.daily_flights(spark, empty, day, target=f"{target}-flights").count() == 0
    assert spark.read.parquet(f"{target}-flights").count() == 0


def test_catalog_rows_go_by_name(spark):
    table = "by_name_" + new_scratch_path(spark, "x").split("paxtrail-")[-1][:12]
    path = new_scratch_path(spark, "catalog")
    append_to_catalog(spark.createDataFrame([("1", "2")], "a string, b string"), table, path)
    append_to_catalog(spark.createDataFrame([("4", "3")], "b string, a string"), table)
    assert rows_of(spark.table(table).collect()) == [("1", "2"), ("3", "4")]


def test_added_columns_survive_and_only_current_rows_are_read(spark):
    path = new_scratch_path(spark, "mirror")
    write_table(spark.createDataFrame([("1", "x", "t", "d"), ("2", "y", None, "d")], "id string, a string, tags string, day string"), path, "day")
    batch = spark.createDataFrame([("1", "z", "d"), ("3", "w", "d")], "id string, a string, day string")
    upsert_by_id(spark, path, batch)
    want = [("1", "z", "t"), ("2", "y", None), ("3", "w", None)]
    assert rows_of(read_published(spark, path).select("id", "a", "tags").collect()) == want
    assert rows_of(scan_published(spark, path, batch.schema).collect()) == [(i, a, "d") for i, a, _ in want]
