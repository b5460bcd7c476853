"""Normalization of raw feed rows.

Each function maps a raw feed (all-string columns) to typed, renamed columns:
the journey key, the parsed flight date, audit times cut to seconds and the
division code. They are pure projections: one output row per input row, no
filter and no shuffle, so they fuse into the scan's code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.functions import (
    alert_key,
    audit_time,
    colon_time,
    division_code,
    event_time,
    flight_date,
    journey_key,
)


def _audit(df: DataFrame) -> list:
    return [audit_time("xtLrsj").alias("ingested_at"), F.col("xtZxbz").alias("deleted")]


def normalize_bookings(raw: DataFrame) -> DataFrame:
    """Booking messages; schedule times and booking time pass through unparsed."""
    return raw.select(
        F.col("rowkey").alias("id"),
        journey_key("zjhm", "flightNo", "flightDate").alias("journey_key"),
        F.col("zjhm").alias("doc_no"),
        F.col("zjlx").alias("doc_type"),
        F.col("cnName").alias("passenger_name"),
        F.col("flightNo").alias("flight_no"),
        flight_date("flightDate").alias("flight_date"),
        F.col("qfsj").alias("dep_time"),
        F.col("ddsj").alias("arr_time"),
        F.col("qfjcdm").alias("origin"),
        F.col("ddjcdm").alias("dest"),
        F.col("rksj").alias("booked_at"),
        division_code("zjhm").alias("division_code"),
        *_audit(raw),
    )


def normalize_checkins(raw: DataFrame) -> DataFrame:
    """Check-in messages with an HH:mm check-in time and the route they carry."""
    return raw.select(
        F.col("rowkey").alias("id"),
        journey_key("cNumber", "flightNo", "flightDate").alias("journey_key"),
        F.col("cNumber").alias("doc_no"),
        F.col("cType").alias("doc_type"),
        F.col("cnName").alias("passenger_name"),
        F.col("flightNo").alias("flight_no"),
        flight_date("flightDate").alias("flight_date"),
        F.col("gender"),
        F.col("seat"),
        F.col("brdno").alias("boarding_no"),
        colon_time("ckitm").alias("checkin_time"),
        F.col("loc").alias("counter"),
        F.col("dept").alias("origin"),
        F.col("dest").alias("dest"),
        division_code("cNumber").alias("division_code"),
        *_audit(raw),
    )


def normalize_screenings(raw: DataFrame) -> DataFrame:
    """Security-lane passages; this feed has no document type."""
    return raw.select(
        F.col("rowkey").alias("id"),
        journey_key("idcard", "flightNo", "flightDate").alias("journey_key"),
        F.col("idcard").alias("doc_no"),
        F.col("name").alias("passenger_name"),
        F.col("flightNo").alias("flight_no"),
        flight_date("flightDate").alias("flight_date"),
        F.col("brdno").alias("boarding_no"),
        F.col("channelNo").alias("lane"),
        event_time("sctm").alias("screened_at"),
        division_code("idcard").alias("division_code"),
        *_audit(raw),
    )


def normalize_boardings(raw: DataFrame) -> DataFrame:
    """Gate scans with gate, seat, status and the parsed boarding time."""
    return raw.select(
        F.col("rowkey").alias("id"),
        journey_key("cNumber", "flightNo", "flightDate").alias("journey_key"),
        F.col("cNumber").alias("doc_no"),
        F.col("cType").alias("doc_type"),
        F.col("cnName").alias("passenger_name"),
        F.col("flightNo").alias("flight_no"),
        flight_date("flightDate").alias("flight_date"),
        F.col("gate"),
        F.col("brdno").alias("boarding_no"),
        F.col("brdst").alias("boarding_status"),
        F.col("seat"),
        event_time("optm").alias("boarded_at"),
        division_code("cNumber").alias("division_code"),
        *_audit(raw),
    )


def normalize_arrivals(raw: DataFrame) -> DataFrame:
    """Inbound passengers with their own route codes."""
    return raw.select(
        F.col("rowkey").alias("id"),
        journey_key("zjhm", "flightNo", "flightDate").alias("journey_key"),
        F.col("zjhm").alias("doc_no"),
        F.col("cnName").alias("passenger_name"),
        F.col("flightNo").alias("flight_no"),
        flight_date("flightDate").alias("flight_date"),
        F.col("qfjcdm").alias("origin"),
        F.col("ddjcdm").alias("dest"),
        division_code("zjhm").alias("division_code"),
        *_audit(raw),
    )


def normalize_alerts(raw: DataFrame) -> DataFrame:
    """Alerts keyed by document plus flight reference without hyphens."""
    return raw.select(
        F.col("rowkey").alias("id"),
        alert_key("zjhm", "flate").alias("alert_key"),
        F.col("zjhm").alias("doc_no"),
        F.col("sjly").alias("category"),
        F.col("sjlyid").alias("source_id"),
        *_audit(raw),
    )


def normalize_alert_sources(raw: DataFrame) -> DataFrame:
    """Alert source pointers: which feed row a match was made on."""
    return raw.select(
        F.col("rowkey").alias("id"),
        F.col("source"),
        F.col("sourceid").alias("source_id"),
        F.col("cnName").alias("passenger_name"),
        F.col("zjhm").alias("doc_no"),
        F.col("fssj").alias("occurred"),
        audit_time("xtLrsj").alias("ingested_at"),
        audit_time("xtZhxgsj").alias("modified_at"),
        F.col("xtZxbz").alias("deleted"),
    )


NORMALIZERS = {
    "bookings": normalize_bookings,
    "checkins": normalize_checkins,
    "screenings": normalize_screenings,
    "boardings": normalize_boardings,
    "arrivals": normalize_arrivals,
    "alerts": normalize_alerts,
    "alert_sources": normalize_alert_sources,
}
