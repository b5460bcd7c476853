"""Keyed writes, merges and published tables, also when a write dies half-way."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import DataFrameWriter

from paxtrail.sources import tables
from paxtrail.sources.tables import (append_period, merge_fill_missing, new_scratch_path, publish, read_published,
                                     read_table, replace_by_id, replace_rows, upsert_by_id, upsert_rows, write_table)
from tests.helpers import rows_of


def test_replace_loses_absent_columns(spark):
    target = spark.createDataFrame([("1", "x", "y"), ("2", "p", "q")], "id string, a string, b string")
    new = spark.createDataFrame([("1", "z")], "id string, b string")
    out = replace_rows(target, new)
    assert rows_of(out.collect()) == [("1", None, "z"), ("2", "p", "q")]


def test_upsert_keeps_stored_values_and_adds_stubs(spark):
    target = spark.createDataFrame([("1", "x", "y")], "id string, a string, b string")
    patch = spark.createDataFrame([("1", None, "z", "t1"), ("9", None, None, "t9")],
                                  "id string, a string, b string, tags string")
    out = upsert_rows(target, patch)
    assert rows_of(out.collect()) == [("1", "x", "z", "t1"), ("9", None, None, "t9")]
    again = upsert_rows(out, patch)
    assert rows_of(again.collect()) == rows_of(out.collect())
    overwriting = upsert_rows(target, patch, null_overwrites=True)
    assert ("1", None, "z", "t1") in rows_of(overwriting.collect())


def test_merge_fill_missing_stored_values_win(spark):
    stored = spark.createDataFrame([("k1", "x", None, ["r1"])], "journey_key string, a string, b string, ids array<string>")
    batch = spark.createDataFrame([("k1", "w", "z", ["r2", "r1"]), ("k2", "", None, None)],
                                  "journey_key string, a string, b string, ids array<string>")
    out = merge_fill_missing(stored, batch)
    assert rows_of(out.collect()) == [("k1", "x", "z", ("r1", "r2")), ("k2", "", None, ())]
    assert rows_of(merge_fill_missing(out, batch).collect()) == rows_of(out.collect())


def test_keyed_writes_to_a_plain_table(spark):
    path = new_scratch_path(spark, "t")
    assert read_table(spark, path, spark.createDataFrame([], "id string").schema).count() == 0
    write_table(spark.createDataFrame([("1",)], "id string"), path)
    replace_by_id(spark, path, spark.createDataFrame([("2",)], "id string"))
    out = upsert_by_id(spark, path, spark.createDataFrame([("2", "a")], "id string, tags string"))
    assert rows_of(out.collect()) == [("1", None), ("2", "a")]


def test_append_period_replaces_only_its_period(spark):
    import datetime as dt
    path = new_scratch_path(spark, "report")
    d1, d2 = dt.date(2024, 3, 1), dt.date(2024, 3, 2)
    schema = "feed string, rows bigint, period date"
    append_period(spark.createDataFrame([("a", 1, d1)], schema), path, "period")
    append_period(spark.createDataFrame([("a", 2, d2)], schema), path, "period")
    append_period(spark.createDataFrame([("a", 3, d1)], schema), path, "period")
    got = rows_of(spark.read.schema(schema).parquet(path).collect())
    assert got == [("a", 2, "2024-03-02"), ("a", 3, "2024-03-01")]


D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def _files(path: str, day: str) -> set[str]:
    return {f for f in os.listdir(f"{path.removeprefix('file:')}/day={day}") if f.endswith(".parquet")}


def test_a_split_table_rewrites_only_touched_partitions(spark):
    schema = spark.createDataFrame([], "id string, v string, day date").schema
    path = new_scratch_path(spark, "parts")
    write_table(spark.createDataFrame([("a", "x", D1), ("b", "y", D2), ("c", "z", None)], schema), path, "day")
    before = _files(path, D2)
    publish(spark.createDataFrame([("a", "x2", D1), ("d", "w", D1)], schema), path, "day")
    assert rows_of(read_table(spark, path, schema).collect()) == [
        ("a", "x2", "2024-01-01"), ("b", "y", "2024-01-02"), ("c", "z", None), ("d", "w", "2024-01-01")]
    assert _files(path, D2) == before
    assert rows_of(read_table(spark, path, schema, [D2, None]).collect()) == [("b", "y", "2024-01-02"), ("c", "z", None)]
    publish(spark.createDataFrame([("a", "x3", D1)], schema), path, "day", replaced=[D1, D2])  # empties the second day
    assert rows_of(read_table(spark, path, schema).collect()) == [("a", "x3", "2024-01-01"), ("c", "z", None)]
    write_table(spark.createDataFrame([("e", "q", D2)], schema), path, "day")
    assert rows_of(read_table(spark, path, schema).collect()) == [("e", "q", "2024-01-02")]


@pytest.fixture
def mirror(spark):
    """A made-up mirror split by day, with tags for one of its two records and for a third that has not arrived."""
    path = new_scratch_path(spark, "mirror")
    upsert_by_id(spark, path, spark.createDataFrame([("1", "x", D1), ("2", "y", D2)], MIRROR), partition_by="day")
    upsert_by_id(spark, path, spark.createDataFrame([("1", "t1"), ("3", "t3")], "id string, tags string"))
    return path


MIRROR = "id string, a string, day date"


def _held(spark, path):
    return rows_of(read_published(spark, path).select("id", "a", "tags", "day").collect())


def test_patches_reach_a_table_split_by_day(spark, mirror):
    day = _files(mirror, D2)
    upsert_by_id(spark, mirror, spark.createDataFrame([("1", "t1"), ("3", "t3")], "id string, tags string"))
    assert _held(spark, mirror) == [("1", "x", "t1", "2024-01-01"), ("2", "y", None, "2024-01-02"), ("3", None, "t3", None)]
    assert _files(mirror, D2) == day  # a patch to one day leaves the others alone
    day = _files(mirror, D1)
    upsert_by_id(spark, mirror, spark.createDataFrame([("3", "z", D2)], MIRROR))  # the record arrives and takes its tag
    assert _held(spark, mirror) == [("1", "x", "t1", "2024-01-01"), ("2", "y", None, "2024-01-02"), ("3", "z", "t3", "2024-01-02")]
    assert _files(mirror, D1) == day
    replace_by_id(spark, mirror, spark.createDataFrame([("2", "w", D2)], MIRROR))
    assert ("2", "w", None, "2024-01-02") in _held(spark, mirror)


@pytest.mark.parametrize("step", range(6))
def test_a_rerun_after_a_crash_leaves_one_row_for_each_id(spark, mirror, monkeypatch, step):
    """The write dies before or after each of its stores and overwrites, and is then run again."""
    batch = spark.createDataFrame([("3", "z", D2), ("1", "x", D1)], MIRROR)
    seen = iter(range(100))

    def dying(write):
        def call(self, path, *args, **kwargs):
            now = next(seen)
            if step == 2 * now:
                raise InterruptedError(path)
            write(self, path, *args, **kwargs)
            if step == 2 * now + 1:
                raise InterruptedError(path)
        return call

    with monkeypatch.context() as m:
        m.setattr(DataFrameWriter, "parquet", dying(DataFrameWriter.parquet))
        with pytest.raises(InterruptedError):
            upsert_by_id(spark, mirror, batch)
    upsert_by_id(spark, mirror, batch)
    assert _held(spark, mirror) == [("1", "x", "t1", "2024-01-01"), ("2", "y", None, "2024-01-02"), ("3", "z", "t3", "2024-01-02")]


def test_an_interrupted_overwrite_is_repeated_from_the_stored_copy(spark, mirror, monkeypatch):
    before = _held(spark, mirror)

    def lost(spark, path, kind, by):
        """Spark clears the partitions, then the job dies."""
        empty = spark.read.parquet(path + kind).drop("day").limit(0)
        empty.write.mode("overwrite").parquet(f"{path}/day={D1}")
        raise InterruptedError(path)

    with monkeypatch.context() as m:
        m.setattr(tables, "_overwrite", lost)
        with pytest.raises(InterruptedError):
            upsert_by_id(spark, mirror, spark.createDataFrame([("1", "new", D1)], MIRROR))
    assert len(_held(spark, mirror)) == len(before) - 1
    upsert_by_id(spark, mirror, spark.createDataFrame([("2", "y", D2)], MIRROR))  # any next write mends it
    assert _held(spark, mirror) == [("1", "new", "t1", "2024-01-01"), *before[1:]]


def test_a_split_table_may_start_without_rows(spark):
    path = new_scratch_path(spark, "empty")
    nothing = spark.createDataFrame([], MIRROR)
    for _ in range(2):
        assert upsert_by_id(spark, path, nothing, partition_by="day").columns == ["id", "a", "day"]
    assert read_table(spark, path, nothing.schema, [D1]).count() == 0
    upsert_by_id(spark, path, spark.createDataFrame([("1", "x", D1)], MIRROR), partition_by="day")
    assert rows_of(read_table(spark, path).collect()) == [("1", "x", "2024-01-01")]


def test_new_partitions_are_written_once(spark):
    path, schema = new_scratch_path(spark, "t"), "id string, v string, day date"
    replace_by_id(spark, path, spark.createDataFrame([("1", "a", D1), ("1", "a", D1), (None, "n", D1)], schema), partition_by="day")
    out = replace_by_id(spark, path, spark.createDataFrame([("2", "b", D2), ("2", "b", D2)], schema), partition_by="day")
    assert sorted((r["id"] or "", r["v"]) for r in out.collect()) == [("", "n"), ("1", "a"), ("2", "b")]
    assert not any(tables.path_exists(spark, path + kind) for kind in (tables.MERGED, tables.WHOLE))
