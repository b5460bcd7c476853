"""Feed-level jobs: projections, normalized views, filters, dedupes, feed
inventory and data-quality counts over the raw feeds under ``root``."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxtrail.functions import audit_time, flight_date, journey_key, alert_key, valid_document
from paxtrail.operators import aggregates as agg
from paxtrail.operators import filters
from paxtrail.operators import normalize as norm
from paxtrail.operators.enrich import collect_tags as collect_tags_op
from paxtrail.plans import params
from paxtrail.plans.checkpoints import CheckpointLog, read_increment as read_increment_op
from paxtrail.sources import feeds as src
from paxtrail.sources.schemas import DOCUMENT_COLUMN, INVENTORY_TABLES, STAGE_FEEDS


def scan_table(spark: SparkSession, root: str, feed: str = "checkins",
               columns: tuple[str, ...] = ("rowkey", "cNumber", "flightNo", "flightDate"),
               prefix: str = "zjxx_") -> DataFrame:
    """Project a feed and prefix its column names for clash-free wide joins."""
    return src.scan_table(src.read_feed(spark, root, feed), columns, prefix)


def normalize_bookings(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_bookings(src.read_feed(spark, root, "bookings"))


def normalize_checkins(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_checkins(src.read_feed(spark, root, "checkins"))


def normalize_screenings(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_screenings(src.read_feed(spark, root, "screenings"))


def normalize_boardings(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_boardings(src.read_feed(spark, root, "boardings"))


def normalize_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_arrivals(src.read_feed(spark, root, "arrivals"))


def normalize_alerts(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_alerts(src.read_feed(spark, root, "alerts"))


def normalize_alert_sources(spark: SparkSession, root: str) -> DataFrame:
    return norm.normalize_alert_sources(src.read_feed(spark, root, "alert_sources"))


def valid_documents(spark: SparkSession, root: str) -> DataFrame:
    """Bookings with a well-formed document number, exact repeats once."""
    raw = src.read_feed(spark, root, "bookings").select("rowkey", "zjhm")
    return (filters.valid_documents(raw, "zjhm", dedupe_on=["rowkey"])
            .select(F.col("rowkey").alias("id"), F.col("zjhm").alias("doc_no")))


def active_rows(spark: SparkSession, root: str) -> DataFrame:
    """Alerts that are not soft-deleted."""
    return (filters.active_rows(src.read_feed(spark, root, "alerts"))
            .select(F.col("rowkey").alias("id"), F.col("sjly").alias("category")))


def ingest_window(spark: SparkSession, root: str, start: dt.datetime | None = params.BATCH_START,
                  end: dt.datetime | None = dt.datetime(2024, 3, 31, 23, 59, 59),
                  end_inclusive: bool = True) -> DataFrame:
    """Bookings ingested in a window (start inclusive; end inclusive or not)."""
    raw = src.read_feed(spark, root, "bookings")
    return (filters.ingest_window(raw, start, end, end_inclusive)
            .select(F.col("rowkey").alias("id"), audit_time("xtLrsj").alias("ingested_at")))


def period_slice(spark: SparkSession, root: str, grain: str = "month",
                 as_of: dt.date | None = params.AS_OF) -> DataFrame:
    """Boardings flying in the day or month containing ``as_of`` minus one day."""
    raw = src.read_feed(spark, root, "boardings")
    return (filters.period_slice(raw, "flightDate", grain, as_of)
            .select(F.col("rowkey").alias("id"), flight_date("flightDate").alias("flight_date")))


def distinct_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct airport -> province tuples of the facilities table."""
    return agg.distinct_dimension(src.read_feed(spark, root, "facilities"),
                                  {"jcszdm": "airport", "sfxzqh": "province_code", "sfm": "province"})


def dedupe_by(spark: SparkSession, root: str) -> DataFrame:
    """The newest check-in per journey key (ingest time, then record id)."""
    ck = src.read_feed(spark, root, "checkins").select(
        journey_key("cNumber", "flightNo", "flightDate").alias("journey_key"),
        audit_time("xtLrsj").alias("ingested_at"), F.col("rowkey").alias("id"), "seat")
    return agg.dedupe_by(ck, ["journey_key"], ["ingested_at", "id"], ["id", "seat"])


def collect_tags(spark: SparkSession, root: str) -> DataFrame:
    """Distinct alert categories per alert key, sorted and comma-joined."""
    al = src.read_feed(spark, root, "alerts").select(
        alert_key("zjhm", "flate").alias("alert_key"), "sjly")
    return collect_tags_op(al, "alert_key", "sjly")


def table_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every table under ``root`` with its raw row count."""
    return agg.table_inventory({t: src.read_feed(spark, root, t) for t in INVENTORY_TABLES})


def latest_checkpoint(spark: SparkSession, root: str) -> DataFrame:
    """Current position of every pipeline in the checkpoint log."""
    return agg.latest_checkpoint(src.read_feed(spark, root, "run_log"))


def read_increment(spark: SparkSession, root: str,
                   pipeline: str = params.JOURNEYS_PIPELINE) -> DataFrame:
    """Check-ins ingested since the pipeline's checkpoint minus one hour."""
    log = CheckpointLog.over_feed(spark, root)
    raw = src.read_feed(spark, root, "checkins")
    return (read_increment_op(raw, log, pipeline)
            .select(F.col("rowkey").alias("id"), audit_time("xtLrsj").alias("ingested_at")))


def unseen_rows(spark: SparkSession, root: str, since: dt.datetime = params.CUTOFF) -> DataFrame:
    """Bookings ingested from ``since`` on whose journey key was not stored before."""
    raw = src.read_feed(spark, root, "bookings").select(
        "rowkey", journey_key("zjhm", "flightNo", "flightDate").alias("journey_key"), "xtLrsj")
    stored = filters.ingest_window(raw, end=since).select("journey_key").where(
        F.col("journey_key").isNotNull()).distinct()
    batch = filters.ingest_window(raw, start=since).select(
        F.col("rowkey").alias("id"), "journey_key").distinct()
    return batch.join(stored, "journey_key", "left_anti").select("id", "journey_key")


def batch_feed_volume(spark: SparkSession, root: str, start: dt.datetime = params.BATCH_START,
                      end: dt.datetime = params.BATCH_END) -> DataFrame:
    """Rows per stage feed in one ingest batch [start, end); empty feeds absent."""
    feeds = {f: src.read_feed(spark, root, f) for f in STAGE_FEEDS.values()}
    return agg.batch_feed_volume(feeds, start, end)


def feed_quality_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per stage feed: rows failing each check the journey build relies on.

    One scan per feed with conditional counts; only the exact distinct-row
    count needs a shuffle (by record id, which spreads evenly).
    """
    out = None
    for feed in STAGE_FEEDS.values():
        doc = DOCUMENT_COLUMN[feed]
        df = src.read_feed(spark, root, feed)
        part = df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("rowkey").alias("__distinct"),
            F.count_if(~valid_document(doc)).alias("invalid_document"),
            F.count_if(flight_date("flightDate").isNull()).alias("bad_flight_date"),
            F.count_if(journey_key(doc, "flightNo", "flightDate").isNull()).alias("null_key"),
            F.count_if(audit_time("xtLrsj").isNull()).alias("bad_ingest_time"),
            F.count_if(F.col("xtZxbz") == "1").alias("deleted"),
        ).select(F.lit(feed).alias("feed"), "rows",
                 (F.col("rows") - F.col("__distinct")).alias("repeated"), "invalid_document",
                 "bad_flight_date", "null_key", "bad_ingest_time", "deleted")
        out = part if out is None else out.unionByName(part)
    return out
