"""Enrichment: alert flags, decoded labels, route columns, inherited routes,
alert tags and the alert trail."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.functions import CATEGORY_FLAGS, gender_label
from paxtrail.operators.lookups import (
    DIVISION_DOMAIN,
    DOC_TYPE_DOMAIN,
    ROUTE_COLUMNS,
    AIRPORT_DOMAIN,
    airport_lookup,
    counter_lookup,
    dictionary_lookup,
    lane_lookup,
    lookup_join,
    sized_broadcast,
    with_route,
)
from paxtrail.operators.filters import active_rows

FLAG_COLUMNS = list(CATEGORY_FLAGS)


# --------------------------------------------------------------------------
# alert flags and tags
# --------------------------------------------------------------------------

def category_flags(alerts: DataFrame, categories: Mapping[str, str] = CATEGORY_FLAGS,
                   key_col: str = "alert_key", category_col: str = "category") -> DataFrame:
    """One row per alert key with one column per category: its label or NULL.

    ``alerts`` are normalized alerts, already filtered as the caller wants
    (live ones for journey flags). The aggregate is partial, so many alerts
    on one key are combined before the shuffle.
    """
    aggs = [F.max(F.when(F.col(category_col) == F.lit(v), F.lit(v))).alias(flag)
            for flag, v in categories.items()]
    flagged = (alerts.where(F.col(key_col).isNotNull())
               .where(F.col(category_col).isin(list(categories.values())))
               .groupBy(F.col(key_col).alias("__flag_key")).agg(*aggs))
    return flagged


def flag_categories(df: DataFrame, alerts: DataFrame, categories: Mapping[str, str] = CATEGORY_FLAGS,
                    key_col: str = "journey_key") -> DataFrame:
    """Add one column per alert category holding its label if a live alert matches.

    Never multiplies rows: the alerts are reduced to one row per key first.
    NULL keys never match.
    """
    live = active_rows(alerts, "deleted")
    flags = category_flags(live, categories)
    out = df.join(flags, df[key_col] == flags["__flag_key"], "left").drop("__flag_key")
    return out


def collect_tags(df: DataFrame, key: str, value: str, out: str = "tags") -> DataFrame:
    """Distinct non-NULL values per key, sorted by code point and comma-joined."""
    return df.groupBy(key).agg(
        F.array_join(F.array_sort(F.collect_set(value)), ",").alias(out))


def tag_alert_sources(sources: DataFrame, alerts: DataFrame) -> DataFrame:
    """Alert source rows pointed at by at least one alert, with the alert categories.

    ``sources`` and ``alerts`` are raw feeds. Deleted alerts count too, and
    categories are not trimmed.
    """
    tags = collect_tags(alerts.where(F.col("sjlyid").isNotNull()), "sjlyid", "sjly")
    src = sources.dropDuplicates(["rowkey"])
    return (src.join(tags, src["rowkey"] == tags["sjlyid"], "inner")
            .select(F.col("rowkey").alias("id"), "source", "sourceid", "tags", "cnName", "zjhm",
                    "fssj", F.try_to_timestamp(F.substring("xtLrsj", 1, 19),
                                               F.lit("yyyy-MM-dd HH:mm:ss")).alias("ingested_at"),
                    F.col("xtZxbz").alias("deleted")))


def feed_tags(sources: DataFrame, alerts: DataFrame, feeds: Mapping[str, str]) -> DataFrame:
    """Tags per (feed, record) that alerts were matched on.

    ``feeds`` maps the ``source`` values to keep onto feed names. Several
    source pointers to one record give the sorted distinct union of their
    categories; other sources are ignored.
    """
    src = (sources.where(F.col("source").isin(list(feeds)) & F.col("sourceid").isNotNull())
           .select("rowkey", "source", "sourceid").dropDuplicates(["rowkey"]))
    hits = alerts.where(F.col("sjlyid").isNotNull()).select("sjlyid", "sjly")
    joined = src.join(hits, src["rowkey"] == hits["sjlyid"], "inner")
    mapping = F.create_map(*[x for k, v in feeds.items() for x in (F.lit(k), F.lit(v))])
    return (joined.groupBy(mapping[F.col("source")].alias("feed"), F.col("sourceid").alias("id"))
            .agg(F.array_join(F.array_sort(F.collect_set("sjly")), ",").alias("tags")))


def propagate_tags(sources: DataFrame, alerts: DataFrame, feed_ids: DataFrame,
                   feeds: Mapping[str, str]) -> DataFrame:
    """Tag patches for stage records, marking ids not yet present as stubs.

    ``feed_ids`` holds (feed, id) of the records already mirrored.
    """
    patches = feed_tags(sources, alerts, feeds)
    known = feed_ids.select("feed", "id", F.lit(True).alias("__known")).dropDuplicates(["feed", "id"])
    return (patches.join(known, ["feed", "id"], "left")
            .select("feed", "id", "tags", F.col("__known").isNull().alias("stub")))


def alert_trail(alerts: DataFrame, notices: DataFrame, logs: DataFrame) -> DataFrame:
    """Flatten alert -> notice -> log; the row id is the deepest id present."""
    a = alerts.select(F.col("rowkey").alias("alert_id")).distinct()
    m = notices.select(F.col("rowkey").alias("message_id"), F.col("bussId").alias("__m_alert"))
    lg = logs.select(F.col("rowkey").alias("log_id"), F.col("msgId").alias("__l_msg"))
    out = (a.join(m, a["alert_id"] == m["__m_alert"], "left")
           .join(lg, F.col("message_id") == lg["__l_msg"], "left"))
    return out.select(F.coalesce("log_id", "message_id", "alert_id").alias("id"),
                      "alert_id", "message_id", "log_id")


# --------------------------------------------------------------------------
# decoded labels
# --------------------------------------------------------------------------

def decode_dictionary(df: DataFrame, dictionary: DataFrame, domain: str, code_col: str,
                      out_col: str) -> DataFrame:
    """Add the label of ``code_col`` in a dictionary domain, NULL if unknown."""
    lk = sized_broadcast(dictionary_lookup(dictionary, domain))
    return lookup_join(df, lk, code_col, {"label": out_col})


def decode_booking_labels(bookings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Document type, division and airport names for normalized bookings."""
    out = decode_dictionary(bookings, dictionary, DOC_TYPE_DOMAIN, "doc_type", "doc_type_name")
    out = decode_dictionary(out, dictionary, DIVISION_DOMAIN, "division_code", "division_name")
    airports = sized_broadcast(dictionary_lookup(dictionary, AIRPORT_DOMAIN))
    out = lookup_join(out, airports, "origin", {"label": "origin_name"})
    return lookup_join(out, airports, "dest", {"label": "dest_name"})


def decode_facilities(checkins: DataFrame, screenings: DataFrame, facilities: DataFrame) -> DataFrame:
    """Counter names of check-ins and lane names of screenings, as (feed, id, code, name)."""
    counters = sized_broadcast(counter_lookup(facilities))
    lanes = sized_broadcast(lane_lookup(facilities))
    c = lookup_join(checkins.select(F.lit("checkins").alias("feed"), "id",
                                    F.col("counter").alias("code")).distinct(),
                    counters, "code", {"name": "name"})
    s = lookup_join(screenings.select(F.lit("screenings").alias("feed"), "id",
                                      F.col("lane").alias("code")).distinct(),
                    lanes, "code", {"name": "name"})
    return c.unionByName(s)


def enrich_route(df: DataFrame, dictionary: DataFrame, facilities: DataFrame,
                 origin_col: str = "origin", dest_col: str = "dest") -> DataFrame:
    """Add the six route columns for an origin and a destination airport code."""
    airports = sized_broadcast(airport_lookup(dictionary, facilities))
    return with_route(df, airports, origin_col, dest_col)


def enrich_journeys(journeys: DataFrame, dictionary: DataFrame, facilities: DataFrame,
                    run_time: dt.datetime) -> DataFrame:
    """Decode stitched journeys: document type, division, airports, lane, counter,
    gender and check-in time, plus the run time as ``computed_at``."""
    out = decode_dictionary(journeys, dictionary, DOC_TYPE_DOMAIN, "doc_type", "doc_type_name")
    out = out.withColumn("__division", F.substring("doc_no", 1, 6))
    out = decode_dictionary(out, dictionary, DIVISION_DOMAIN, "__division", "division_name")
    out = out.drop("__division")
    airports = sized_broadcast(dictionary_lookup(dictionary, AIRPORT_DOMAIN))
    out = lookup_join(out, airports, "origin", {"label": "origin_name"})
    out = lookup_join(out, airports, "dest", {"label": "dest_name"})
    out = lookup_join(out, sized_broadcast(lane_lookup(facilities)), "lane", {"name": "lane_name"})
    out = lookup_join(out, sized_broadcast(counter_lookup(facilities)), "counter",
                      {"name": "counter_name"})
    return (out.withColumn("gender_label", gender_label("gender"))
            .withColumn("checkin_time", F.when(F.col("checkin_time") == ":", F.lit(""))
                        .otherwise(F.col("checkin_time")))
            .withColumn("computed_at", F.lit(run_time).cast("timestamp")))


# --------------------------------------------------------------------------
# routes inherited from bookings
# --------------------------------------------------------------------------

def newest_booking_per_key(bookings: DataFrame, columns: list[str]) -> DataFrame:
    """One donor booking per non-NULL journey key: the newest (ingested_at, id)."""
    rec = F.struct("ingested_at", "id", *columns)
    return (bookings.where(F.col("journey_key").isNotNull())
            .groupBy("journey_key").agg(F.max(rec).alias("donor"))
            .select("journey_key", *[F.col(f"donor.{c}").alias(c) for c in ["id"] + columns]))


def inherit_route_from_bookings(targets: Mapping[str, DataFrame], bookings: DataFrame,
                                route_columns: list[str] = ROUTE_COLUMNS) -> DataFrame:
    """Patch rows (feed, id, route columns) for records whose key has a donor booking.

    ``bookings`` carry ``journey_key``, ``ingested_at``, ``id`` and the route
    columns already resolved; the newest booking per key is the donor.
    """
    donors = newest_booking_per_key(bookings, route_columns).drop("id")
    out = None
    for feed, df in targets.items():
        part = (df.where(F.col("journey_key").isNotNull())
                .select(F.lit(feed).alias("feed"), "id", "journey_key").distinct()
                .join(donors, "journey_key", "inner")
                .select("feed", "id", *route_columns))
        out = part if out is None else out.unionByName(part)
    return out
