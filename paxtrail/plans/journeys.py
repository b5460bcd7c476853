"""Journey jobs: the full build, the incremental refresh, reflagging and the
day views built on journeys."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from paxtrail.functions import CATEGORY_FLAGS, journey_key, key_group, flight_date, valid_document
from paxtrail.operators import stitch as stitching
from paxtrail.operators.enrich import (category_flags, decode_booking_labels, decode_facilities,
                                       enrich_journeys, enrich_route, flag_categories)
from paxtrail.operators.enrich import inherit_route_from_bookings as inherit_route_op
from paxtrail.operators.filters import active_rows, ingest_window
from paxtrail.operators.lookups import ROUTE_COLUMNS
from paxtrail.operators.normalize import (NORMALIZERS, normalize_alerts, normalize_boardings,
                                          normalize_bookings, normalize_checkins,
                                          normalize_screenings)
from paxtrail.operators.stitch import STAGES, JOURNEY_COLUMNS, journey_columns, stitch_latest_records
from paxtrail.plans import params
from paxtrail.plans.checkpoints import CheckpointLog
from paxtrail.sources.feeds import read_feed
from paxtrail.sources.schemas import DOCUMENT_COLUMN, STAGE_FEEDS, feed_schema
from paxtrail.sources.tables import (finish_publishing, new_scratch_path, partition_values, publish, read_table,
                                     stored_copy)

FLAGS = list(CATEGORY_FLAGS)

# Columns of the published journeys table.
JOURNEY_TABLE_COLUMNS = [
    "id", "journey_key", "anchor", "booking_id", "checkin_id", "screening_id", "boarding_id",
    "doc_no", "doc_type", "doc_type_name", "division_code", "division_name", "flight_no",
    "flight_date", "passenger_name", "seat", "boarding_no", "origin", "dest", "origin_name",
    "dest_name", "dep_time", "arr_time", "booked_at", "gender_label", "checkin_time",
    "counter_name", "lane_name", "screened_at", "gate", "boarded_at", "boarding_status",
    "ingested_at", *FLAGS, "computed_at",
]

# The journeys table is partitioned by the end of the journey key, which is that of
# its raw flight date: every key lives in exactly one partition and merges
# rewrite only the partitions of the keys they touch.
PARTITION_COLUMN = "key_group"

BUILD_COLUMNS = ["id", "journey_key", "anchor", "booking_id", "checkin_id", "screening_id",
                 "boarding_id", "doc_no", "flight_no", "flight_date", "passenger_name", "seat",
                 "boarding_no", "origin_name", "dest_name", "gender_label", *FLAGS, "computed_at"]


def load_stages(spark: SparkSession, root: str, cutoff: dt.datetime | None = None,
                valid_only: bool = True, groups: Iterable[str] | None = None) -> dict[str, DataFrame]:
    """Normalized stage feeds, optionally cut by ingest time, document and key group.

    Filters are applied to the raw columns before normalizing so that they
    reach the Parquet scan.
    """
    out = {}
    for stage in STAGES:
        feed = STAGE_FEEDS[stage]
        raw = read_feed(spark, root, feed)
        if cutoff is not None:
            raw = ingest_window(raw, end=cutoff)
        if valid_only:
            raw = raw.where(valid_document(DOCUMENT_COLUMN[feed]))
        if groups is not None:
            key = journey_key(DOCUMENT_COLUMN[feed], "flightNo", "flightDate")
            raw = raw.where(key_group(key, flight_date("flightDate")).isin(list(groups)))
        out[stage] = NORMALIZERS[feed](raw)
    return out


def load_alerts(spark: SparkSession, root: str) -> DataFrame:
    return normalize_alerts(read_feed(spark, root, "alerts"))


def journey_rows(stages: Mapping[str, DataFrame], alerts: DataFrame | None, dictionary: DataFrame,
                 facilities: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Stitch (latest fan-out), flag and decode journeys.

    ``alerts`` are normalized alerts; with None the flag columns are NULL.
    """
    j = journey_columns(stitch_latest_records(stages))
    if alerts is not None:
        j = flag_categories(j, alerts)
    else:
        for f in FLAGS:
            j = j.withColumn(f, F.lit(None).cast("string"))
    j = enrich_journeys(j, dictionary, facilities, run_time)
    return j.select(*JOURNEY_TABLE_COLUMNS)


def build_journeys(spark: SparkSession, root: str, cutoff: dt.datetime = params.CUTOFF,
                   run_time: dt.datetime = params.RUN_TIME, target: str | None = None,
                   log: CheckpointLog | None = None) -> DataFrame:
    """Full build: journeys of every valid stage record ingested before ``cutoff``.

    Stitches, flags live alerts, decodes labels, replaces the journeys table
    at ``target`` and, only after the write commits, appends
    ``(endtimestamp, cutoff)`` to the checkpoint log. Returns the published rows.
    """
    target = target or new_scratch_path(spark, "journeys")
    log = log or CheckpointLog.over_feed(spark, root)
    rows = journey_rows(load_stages(spark, root, cutoff), load_alerts(spark, root),
                        read_feed(spark, root, "dict_items"), read_feed(spark, root, "facilities"),
                        run_time)
    write_journeys(rows, target)
    log.advance(params.JOURNEYS_PIPELINE, cutoff)
    return read_journeys(spark, target).select(*BUILD_COLUMNS)


def refresh_journeys(spark: SparkSession, root: str, journeys: str, log: CheckpointLog,
                     run_start: dt.datetime, run_time: dt.datetime | None = None) -> DataFrame:
    """Incremental refresh of the journeys table at ``journeys``.

    Rows ingested since the checkpoint minus the overlap *touch* their journey
    keys. Each touched key is re-stitched from its full history (so a stage
    arriving long after its booking joins the same journey) and replaces all
    stored rows of that key, since its anchor and id may change. Stored flags
    carry over by key; the refresh computes no new flags. NULL-key records
    merge by id. The checkpoint advances to ``run_start`` after the write, so
    a failed run is simply rerun from the old position.
    """
    run_time = run_time or run_start
    since = log.position(params.JOURNEYS_PIPELINE)
    since = since - params.OVERLAP if since is not None else None
    touched = None
    for s in STAGES:
        feed = STAGE_FEEDS[s]
        raw = read_feed(spark, root, feed)
        raw = ingest_window(raw, start=since) if since is not None else raw.where(
            F.col("xtLrsj").isNotNull())
        new = NORMALIZERS[feed](raw.where(valid_document(DOCUMENT_COLUMN[feed])))
        part = new.select("journey_key", key_group("journey_key", "flight_date").alias(PARTITION_COLUMN),
                          F.when(F.col("journey_key").isNull(), F.col("id")).alias("lone_id"),
                          F.lit(s).alias("stage"))
        touched = part if touched is None else touched.unionByName(part)
    touched = touched.persist()
    touched_keys = touched.where(F.col("journey_key").isNotNull()).select("journey_key").distinct()
    touched_lone = touched.where(F.col("journey_key").isNull()).select(
        F.col("lone_id").alias("id"), "stage").distinct()
    # every record of a key is in the key's group: the history read is cut to
    # the touched groups (a calendar-bounded list) before the key semi-join
    groups = partition_values(touched, PARTITION_COLUMN)
    history = load_stages(spark, root, groups=groups)
    scoped = {}
    for s, df in history.items():
        keyed = df.join(touched_keys, "journey_key", "left_semi")
        lone = df.where(F.col("journey_key").isNull()).join(
            touched_lone.where(F.col("stage") == s).select("id"), "id", "left_semi")
        scoped[s] = keyed.unionByName(lone)
    fresh = journey_rows(scoped, None, read_feed(spark, root, "dict_items"),
                         read_feed(spark, root, "facilities"), run_time).persist()
    if groups:
        finish_publishing(spark, journeys, PARTITION_COLUMN)
        write_journeys(merge_journeys(read_journeys(spark, journeys, groups), fresh), journeys, groups)
    fresh.unpersist()
    touched.unpersist()
    log.advance(params.JOURNEYS_PIPELINE, run_start)
    return read_journeys(spark, journeys)


def merge_journeys(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Replace stored journeys by journey key (NULL keys by id), carrying flags over."""
    fresh = fresh.drop(*FLAGS)
    old_flags = (stored.where(F.col("journey_key").isNotNull()).groupBy("journey_key")
                 .agg(*[F.max(f).alias(f) for f in FLAGS]))
    fresh_keyed = fresh.where(F.col("journey_key").isNotNull()).join(old_flags, "journey_key", "left")
    fresh_lone = fresh.where(F.col("journey_key").isNull()).join(
        stored.where(F.col("journey_key").isNull()).select("id", *FLAGS), "id", "left")
    keep_keyed = stored.where(F.col("journey_key").isNotNull()).join(
        fresh.where(F.col("journey_key").isNotNull()).select("journey_key").distinct(),
        "journey_key", "left_anti")
    keep_lone = stored.where(F.col("journey_key").isNull()).join(
        fresh.where(F.col("journey_key").isNull()).select("id"), "id", "left_anti")
    cols = stored.columns
    return (keep_keyed.select(*cols).unionByName(keep_lone.select(*cols))
            .unionByName(fresh_keyed.select(*cols)).unionByName(fresh_lone.select(*cols)))


def reflag(journeys: DataFrame, flags: DataFrame) -> DataFrame:
    """Set NULL flags on journeys from those of their key; never clears a flag or adds a row."""
    new = {f: F.col(f"__new_{f}") for f in FLAGS}
    renamed = flags.select("__flag_key", *[F.col(f).alias(f"__new_{f}") for f in FLAGS])
    out = journeys.join(renamed, journeys["journey_key"] == renamed["__flag_key"], "left")
    return out.select(*[F.coalesce(F.col(c), new[c]).alias(c) if c in FLAGS else F.col(c)
                        for c in journeys.columns])


def reflag_partitions(spark: SparkSession, journeys: str, alerts: DataFrame,
                      schema: StructType | None = None) -> None:
    """Patch flags from normalized ``alerts`` onto the journeys table at ``journeys``.

    An alert key names its key group, so only those groups are searched for journeys
    that lack a flag, and only groups with such a journey are rewritten. The same
    alerts again write nothing.
    """
    finish_publishing(spark, journeys, PARTITION_COLUMN)
    flags = stored_copy(category_flags(active_rows(alerts, "deleted")), "flags")
    near = partition_values(flags.select(key_group("__flag_key", F.lit(None).cast("date")).alias(PARTITION_COLUMN)), PARTITION_COLUMN)
    schema = schema or _with_group(journeys_schema(spark))
    wanted = flags.select(F.col("__flag_key").alias("journey_key"), *[F.col(f).alias(f"__new_{f}") for f in FLAGS])
    missing = F.lit(False)
    for f in FLAGS:
        missing = missing | (F.col(f).isNull() & F.col(f"__new_{f}").isNotNull())
    lacking = read_table(spark, journeys, schema, near).join(wanted, "journey_key").where(missing)
    if groups := partition_values(lacking, PARTITION_COLUMN):
        publish(reflag(read_table(spark, journeys, schema, groups), flags), journeys, PARTITION_COLUMN)


def reflag_journeys(spark: SparkSession, root: str, journeys: str) -> DataFrame:
    """Patch flags from all live alerts onto the journeys table at ``journeys``."""
    reflag_partitions(spark, journeys, load_alerts(spark, root))
    return read_journeys(spark, journeys).select("id", "journey_key", *FLAGS)


def journeys_schema(spark: SparkSession) -> StructType:
    """Schema of the published journeys table."""
    empty = {s: spark.createDataFrame([], NORMALIZERS[STAGE_FEEDS[s]](
        spark.createDataFrame([], feed_schema(STAGE_FEEDS[s]))).schema) for s in STAGES}
    return journey_rows(empty, None, spark.createDataFrame([], feed_schema("dict_items")),
                        spark.createDataFrame([], feed_schema("facilities")),
                        dt.datetime(2000, 1, 1)).schema


def _with_group(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField(PARTITION_COLUMN, StringType())])


def read_journeys(spark: SparkSession, journeys: str, groups: set[str] | None = None,
                  schema: StructType | None = None) -> DataFrame:
    """The published journeys, or only those of some key groups."""
    schema = _with_group(schema or journeys_schema(spark))
    return read_table(spark, journeys, schema, groups).drop(PARTITION_COLUMN)


def write_journeys(rows: DataFrame, journeys: str, groups: set[str] | None = None) -> None:
    """Replace some key groups with ``rows``, or the whole table."""
    publish(rows.withColumn(PARTITION_COLUMN, key_group("journey_key", "flight_date")), journeys,
            PARTITION_COLUMN, whole=groups is None, replaced=groups or ())


def day_group(day: dt.date) -> str:
    """The group of all keys that can end in a spelling of ``day``."""
    return f"{day.day % 10}{'JAN FEB MAR APR MAY JUN JUL AUG SEP OCT NOV DEC'.split()[day.month - 1]}{day:%y}"


def alerted_journeys_day(spark: SparkSession, root: str, day: dt.date = params.REPORT_DAY,
                         run_time: dt.datetime = params.RUN_TIME) -> DataFrame:
    """Journeys flying on ``day`` that match at least one live category alert.

    A journey's records all share its key and so the key's group, so the stage
    feeds are cut to the day's group before stitching; the rest of the year is
    never shuffled.
    """
    stages = load_stages(spark, root, groups=[day_group(day)])
    j = journey_columns(stitch_latest_records(stages))
    j = flag_categories(j, load_alerts(spark, root))
    any_flag = F.coalesce(*[F.col(f) for f in FLAGS]).isNotNull()
    return (j.where((F.col("flight_date") == F.lit(day)) & any_flag)
            .select("id", "journey_key", *FLAGS))


# --------------------------------------------------------------------------
# stitch and enrichment views over the raw feeds
# --------------------------------------------------------------------------

def _all_stages(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return load_stages(spark, root, valid_only=False)


def stitch_journeys(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of one record per present stage (all fan-out), with its anchor."""
    return stitching.stitch_journeys(_all_stages(spark, root))


def journeys_from_booking(spark: SparkSession, root: str) -> DataFrame:
    """Journeys anchored at the booking stage, as their four stage ids."""
    return stitching.journeys_from_booking(_all_stages(spark, root))


def journeys_from_checkin(spark: SparkSession, root: str) -> DataFrame:
    """Journeys anchored at the checkin stage, as their four stage ids."""
    return stitching.journeys_from_checkin(_all_stages(spark, root))


def journeys_from_screening(spark: SparkSession, root: str) -> DataFrame:
    """Journeys anchored at the screening stage, as their four stage ids."""
    return stitching.journeys_from_screening(_all_stages(spark, root))


def journeys_from_boarding(spark: SparkSession, root: str) -> DataFrame:
    """Journeys anchored at the boarding stage, as their four stage ids."""
    return stitching.journeys_from_boarding(_all_stages(spark, root))


def stitch_journeys_latest(spark: SparkSession, root: str) -> DataFrame:
    """One journey per anchor record with the newest record of each other stage."""
    return journey_columns(stitch_latest_records(_all_stages(spark, root))).select(*JOURNEY_COLUMNS)


def stitch_stage_detail(spark: SparkSession, root: str) -> DataFrame:
    """Latest stitch exposing each stage's own seat and boarding number."""
    return stitching.stitch_stage_detail(_all_stages(spark, root))


def enrich_journeys_view(spark: SparkSession, root: str,
                         run_time: dt.datetime = params.RUN_TIME) -> DataFrame:
    """Decoded labels of every latest-stitched journey."""
    j = journey_columns(stitch_latest_records(_all_stages(spark, root)))
    out = enrich_journeys(j, read_feed(spark, root, "dict_items"),
                          read_feed(spark, root, "facilities"), run_time)
    return out.select("id", "doc_type_name", "division_name", "origin_name", "dest_name",
                      "lane_name", "counter_name", "gender_label", "checkin_time", "computed_at")


def flag_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct booking with the live alert categories matching its journey key."""
    b = normalize_bookings(read_feed(spark, root, "bookings")).select("id", "journey_key")
    b = b.dropDuplicates(["id"])
    return flag_categories(b, load_alerts(spark, root)).select("id", "journey_key", *FLAGS)


def decode_booking_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """Dictionary labels of each distinct booking: document type, division, airports."""
    b = normalize_bookings(read_feed(spark, root, "bookings")).dropDuplicates(["id"])
    out = decode_booking_labels(b, read_feed(spark, root, "dict_items"))
    return out.select("id", "doc_type_name", "division_code", "division_name", "origin_name",
                      "dest_name")


def decode_facility_names(spark: SparkSession, root: str) -> DataFrame:
    """Counter names of check-ins and lane names of screenings."""
    return decode_facilities(normalize_checkins(read_feed(spark, root, "checkins")),
                             normalize_screenings(read_feed(spark, root, "screenings")),
                             read_feed(spark, root, "facilities"))


def enrich_booking_routes(spark: SparkSession, root: str) -> DataFrame:
    """The six route columns of each distinct booking."""
    b = normalize_bookings(read_feed(spark, root, "bookings")).select(
        "id", "origin", "dest").dropDuplicates(["id"])
    out = enrich_route(b, read_feed(spark, root, "dict_items"), read_feed(spark, root, "facilities"))
    return out.select("id", *ROUTE_COLUMNS)


def inherit_route_from_bookings(spark: SparkSession, root: str) -> DataFrame:
    """Route patches for screenings and boardings from the newest booking of their key."""
    bookings = normalize_bookings(read_feed(spark, root, "bookings")).where(
        F.col("journey_key").isNotNull())
    donors = enrich_route(bookings.select("journey_key", "ingested_at", "id", "origin", "dest"),
                          read_feed(spark, root, "dict_items"), read_feed(spark, root, "facilities"))
    targets = {"screenings": normalize_screenings(read_feed(spark, root, "screenings")),
               "boardings": normalize_boardings(read_feed(spark, root, "boardings"))}
    return inherit_route_op(targets, donors)
