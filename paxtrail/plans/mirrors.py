"""Mirror jobs: cleaned, keyed copies of the feeds, route backfills, alert tags
and the alert trail.

A mirror keeps every raw column of its feed plus the derived ``id``,
``journey_key``, ``flight_date``, ``ingested_at``, ``division_code`` and
``deleted`` columns. Mirrors are keyed by ``id`` and change only through the
keyed writes of :mod:`paxtrail.sources.tables`, so a rerun of any job here
produces the same tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxtrail.functions import alert_key, audit_time, division_code, flight_date, journey_key
from paxtrail.operators.enrich import (
    alert_trail as alert_trail_op,
    inherit_route_from_bookings,
    propagate_tags as propagate_tags_op,
    tag_alert_sources as tag_alert_sources_op,
)
from paxtrail.operators.filters import ingest_window
from paxtrail.operators.lookups import ROUTE_COLUMNS, airport_lookup, sized_broadcast, with_route
from paxtrail.operators.stitch import stitch_latest_records
from paxtrail.plans import params
from paxtrail.plans.checkpoints import CheckpointLog, read_increment
from paxtrail.plans.journeys import load_stages
from paxtrail.sources.feeds import read_feed
from paxtrail.sources.schemas import DOCUMENT_COLUMN, PASSENGER_FEEDS, STAGE_FEEDS, VOLUME_FEEDS
from paxtrail.sources.tables import (
    new_scratch_path,
    one_of_each,
    partition_column,
    read_published,
    replace_by_id,
    stored_copy,
    table_exists,
    upsert_by_id,
    upsert_rows,
    write_table,
)

MIRROR_COLUMNS = ["id", "journey_key", "flight_date", "ingested_at", "division_code", "deleted"]
#: Splits mirrors, so that a patch rewrites only the days it touches.
MIRROR_DAY = "ingest_day"


def _derived(feed: str, raw: DataFrame) -> DataFrame:
    """Raw rows of ``feed`` with the derived mirror columns."""
    if feed in DOCUMENT_COLUMN:
        doc = DOCUMENT_COLUMN[feed]
        key = journey_key(doc, "flightNo", "flightDate")
        day = flight_date("flightDate")
    elif feed == "alerts":
        doc, key, day = "zjhm", alert_key("zjhm", "flate"), F.lit(None).cast("date")
    else:
        doc, key, day = "zjhm", F.lit(None).cast("string"), F.lit(None).cast("date")
    return raw.select(
        F.col("rowkey").alias("id"), key.alias("journey_key"), day.alias("flight_date"),
        audit_time("xtLrsj").alias("ingested_at"), division_code(doc).alias("division_code"),
        F.col("xtZxbz").alias("deleted"), *raw.columns)


def mirror_rows(feed: str, raw: DataFrame) -> DataFrame:
    """Raw rows of ``feed`` with the derived mirror columns, exact repeats once."""
    # dealt by id first: otherwise each task sorts all the rows it reads to fold repeats before they are sent
    return _derived(feed, raw.repartition("rowkey").dropDuplicates(["rowkey"]))


def rows_for(spark: SparkSession, path: str, feed: str, raw: DataFrame) -> DataFrame:
    """Mirror rows of ``raw`` to be stored, with the ingest day unless the mirror at ``path`` exists and is not split by it."""
    rows = _derived(feed, one_of_each(raw.repartition("rowkey"), ["rowkey"]))  # rows are stored whole, so their columns are not aggregated
    if table_exists(spark, path) and partition_column(spark, path) != MIRROR_DAY:
        return rows
    return rows.withColumn(MIRROR_DAY, F.to_date("ingested_at"))


def mirror_feeds(spark: SparkSession, root: str, feeds: tuple[str, ...],
                 mirrors: Mapping[str, str] | None = None) -> dict[str, str]:
    """Replace every row of the named feeds' mirrors; returns the mirror paths."""
    mirrors = dict(mirrors or {})
    for feed in feeds:
        path = mirrors.setdefault(feed, new_scratch_path(spark, f"mirror_{feed}"))
        rows = rows_for(spark, path, feed, read_feed(spark, root, feed))
        replace_by_id(spark, path, rows, partition_by=MIRROR_DAY, read_back=False)
    return mirrors


def mirror_table(spark: SparkSession, root: str, feed: str, mirrors: Mapping[str, str]) -> DataFrame:
    """The stored mirror of ``feed`` when a path is given, else the mirror rows of its feed."""
    if feed in mirrors:
        return read_published(spark, mirrors[feed])
    return mirror_rows(feed, read_feed(spark, root, feed))


def publish_patch(spark: SparkSession, root: str, feed: str, patch: DataFrame,
                  mirrors: dict[str, str], null_overwrites: bool = False) -> None:
    """Upsert ``patch`` onto the mirror of ``feed`` by id.

    A mirror that is not given yet is built from its feed with the patch
    applied in the same write, so the table is written once, not twice.
    """
    if feed in mirrors:
        upsert_by_id(spark, mirrors[feed], patch, null_overwrites=null_overwrites, read_back=False)
    else:
        mirrors[feed] = new_scratch_path(spark, f"mirror_{feed}")
        rows = mirror_rows(feed, read_feed(spark, root, feed))
        write_table(upsert_rows(rows, patch, null_overwrites=null_overwrites), mirrors[feed])


def mirror_full(spark: SparkSession, root: str, mirrors: Mapping[str, str] | None = None) -> DataFrame:
    """Normalize all rows of the five passenger feeds, alerts and alert sources into
    seven mirrors (replace by id); returns the mirrored keys and derived columns."""
    paths = mirror_feeds(spark, root, VOLUME_FEEDS, mirrors)
    out = None
    for feed, path in paths.items():
        part = read_published(spark, path).select(F.lit(feed).alias("feed"), *MIRROR_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def mirror_incremental(spark: SparkSession, root: str, mirrors: Mapping[str, str],
                       log: CheckpointLog, run_start: dt.datetime) -> DataFrame:
    """Upsert passenger-feed rows ingested since the mirror checkpoint into the mirrors.

    Rows ingested at or after the position minus one hour are normalized and
    upserted by id: feed columns take the new values while columns added
    since (tags, routes) survive, and stub rows are completed. The checkpoint
    advances to ``run_start`` only after every mirror is written; a failed run
    restarts from the old position and, the upserts being idempotent,
    duplicates nothing.
    """
    for feed in PASSENGER_FEEDS:
        raw = read_increment(read_feed(spark, root, feed), log, params.MIRRORS_PIPELINE)
        upsert_by_id(spark, mirrors[feed], rows_for(spark, mirrors[feed], feed, raw), partition_by=MIRROR_DAY,
                     read_back=False)
    log.advance(params.MIRRORS_PIPELINE, run_start)
    out = None
    for feed in PASSENGER_FEEDS:
        t = read_published(spark, mirrors[feed])
        tags = F.col("tags") if "tags" in t.columns else F.lit(None).cast("string")
        part = t.select(F.lit(feed).alias("feed"), "id", "journey_key", "ingested_at", tags.alias("tags"))
        out = part if out is None else out.unionByName(part)
    return out


def mirror_arrivals_enriched(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Mirror every arrival with its journey key, flight date and six route columns."""
    airports = sized_broadcast(airport_lookup(read_feed(spark, root, "dict_items"),
                                              read_feed(spark, root, "facilities")))
    rows = with_route(mirror_rows("arrivals", read_feed(spark, root, "arrivals")), airports,
                      "qfjcdm", "ddjcdm")
    target = target or new_scratch_path(spark, "mirror_arrivals")
    out = replace_by_id(spark, target, rows)
    return out.select("id", "journey_key", "flight_date", "division_code", *ROUTE_COLUMNS)


def tag_alert_sources(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Alert sources with at least one alert, tagged with their categories."""
    rows = tag_alert_sources_op(read_feed(spark, root, "alert_sources"), read_feed(spark, root, "alerts"))
    return replace_by_id(spark, target or new_scratch_path(spark, "tagged_sources"), rows)


def propagate_tags(spark: SparkSession, root: str, mirrors: Mapping[str, str] | None = None) -> DataFrame:
    """Patch alert tags onto the four stage mirrors, inserting stubs for unknown ids.

    Mirrors that are not given are built from their feeds in the same write.
    """
    stage_feeds = tuple(STAGE_FEEDS.values())
    paths = dict(mirrors or {})
    known = None
    for f in stage_feeds:
        part = mirror_table(spark, root, f, paths).select(F.lit(f).alias("feed"), "id")
        known = part if known is None else known.unionByName(part)
    patches = stored_copy(propagate_tags_op(read_feed(spark, root, "alert_sources"),
                                            read_feed(spark, root, "alerts"), known,
                                            {f: f for f in stage_feeds}))
    for f in stage_feeds:
        publish_patch(spark, root, f, patches.where(F.col("feed") == f).select("id", "tags"), paths)
    return patches.select("feed", "id", "tags", "stub")


def alert_trail(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Alerts flattened with their notices and log entries; overwrites the trail table."""
    rows = alert_trail_op(read_feed(spark, root, "alerts"), read_feed(spark, root, "notices"),
                          read_feed(spark, root, "notice_logs"))
    return write_table(rows, target or new_scratch_path(spark, "alert_trail"))


# --------------------------------------------------------------------------
# route backfills
# --------------------------------------------------------------------------

def _pending(df: DataFrame) -> DataFrame:
    if "origin_name" not in df.columns:
        return df
    return df.where(F.col("origin_name").isNull())


def route_patch(rows: DataFrame, airports: DataFrame, origin_col: str, dest_col: str,
                feed: str) -> DataFrame:
    """(feed, id, six route columns) for mirror rows with their airport codes."""
    return (with_route(rows.select("id", F.col(origin_col).alias("__o"), F.col(dest_col).alias("__d")),
                       airports, "__o", "__d")
            .select(F.lit(feed).alias("feed"), "id", *ROUTE_COLUMNS))


def inherited_patch(targets: Mapping[str, DataFrame], donors: DataFrame) -> DataFrame:
    """Route patches for pending stage rows from the newest donor booking of their key."""
    return inherit_route_from_bookings({f: _pending(df) for f, df in targets.items()}, donors)


def backfill_today(mirrors: Mapping[str, DataFrame], airports: DataFrame, now: dt.datetime) -> DataFrame:
    """Patches of the same-day backfill.

    The day is the date of ``now`` minus 60 seconds. Pending bookings ingested
    since that day and pending arrivals and check-ins flying that day get
    their route; then that day's pending screenings and boardings inherit from
    that day's enriched bookings.
    """
    day = (now - dt.timedelta(seconds=60)).date()
    start = dt.datetime.combine(day, dt.time())
    b = ingest_window(_pending(mirrors["bookings"]), start=start)
    patches = route_patch(b, airports, "qfjcdm", "ddjcdm", "bookings")
    a = _pending(mirrors["arrivals"]).where(F.col("flight_date") == F.lit(day))
    c = _pending(mirrors["checkins"]).where(F.col("flight_date") == F.lit(day))
    patches = patches.unionByName(route_patch(a, airports, "qfjcdm", "ddjcdm", "arrivals"))
    patches = patches.unionByName(route_patch(c, airports, "dept", "dest", "checkins"))
    booked = mirrors["bookings"].where(F.col("flight_date") == F.lit(day))
    booked = _with_patch(booked, patches.where(F.col("feed") == "bookings"))
    donors = booked.where(F.col("origin_name").isNotNull())
    targets = {f: mirrors[f].where(F.col("flight_date") == F.lit(day))
               for f in ("screenings", "boardings")}
    return patches.unionByName(inherited_patch(targets, donors))


def backfill_routes_today(spark: SparkSession, root: str, mirrors: Mapping[str, str],
                          now: dt.datetime = params.RUN_TIME) -> DataFrame:
    """Same-day route backfill over the mirrors of the five passenger feeds; returns its patches."""
    airports = sized_broadcast(airport_lookup(read_feed(spark, root, "dict_items"),
                                              read_feed(spark, root, "facilities")))
    tables = {feed: read_published(spark, path) for feed, path in mirrors.items()}
    patches = stored_copy(backfill_today(tables, airports, now))
    apply_route_patches(spark, mirrors, patches)
    return patches


def _with_patch(mirror: DataFrame, patch: DataFrame) -> DataFrame:
    """Mirror rows with route columns after applying a route patch (patch wins)."""
    base = mirror
    for c in ROUTE_COLUMNS:
        if c not in base.columns:
            base = base.withColumn(c, F.lit(None).cast("string"))
    p = patch.select("id", *[F.col(c).alias(f"__p_{c}") for c in ROUTE_COLUMNS])
    out = base.join(p, "id", "left")
    return out.select(*[c for c in base.columns if c not in ROUTE_COLUMNS],
                      *[F.coalesce(F.col(f"__p_{c}"), F.col(c)).alias(c) for c in ROUTE_COLUMNS])


def backfill_catchup(mirrors: Mapping[str, DataFrame], airports: DataFrame, now: dt.datetime,
                     horizon_days: int = params.DONOR_HORIZON_DAYS) -> DataFrame:
    """Patches of the catch-up backfill.

    Pending bookings of any age are filled where their origin resolves to a
    name (others are left for later). Pending screenings and boardings then
    inherit from enriched bookings ingested since the date ``horizon_days``
    before ``now``.
    """
    b = route_patch(_pending(mirrors["bookings"]), airports, "qfjcdm", "ddjcdm", "bookings")
    b = b.where(F.col("origin_name").isNotNull())
    since = dt.datetime.combine(now.date() - dt.timedelta(days=horizon_days), dt.time())
    enriched = _with_patch(mirrors["bookings"], b)
    donors = ingest_window(enriched, start=since).where(F.col("origin_name").isNotNull())
    targets = {f: mirrors[f] for f in ("screenings", "boardings")}
    return b.unionByName(inherited_patch(targets, donors))


def apply_route_patches(spark: SparkSession, paths: Mapping[str, str], patches: DataFrame) -> None:
    """Upsert route patches onto each mirror by id, bookings first."""
    for feed in ("bookings", "arrivals", "checkins", "screenings", "boardings"):
        if feed in paths:
            upsert_by_id(spark, paths[feed], patches.where(F.col("feed") == feed).select("id", *ROUTE_COLUMNS),
                         read_back=False)


def backfill_routes_catchup(spark: SparkSession, root: str, now: dt.datetime = params.RUN_TIME,
                            mirrors: Mapping[str, str] | None = None) -> DataFrame:
    """Catch-up route backfill over the booking, screening and boarding mirrors.

    Mirrors that are not given are built from their feeds first (every row
    pending). Bookings are patched before screenings and boardings inherit.
    """
    feeds = ("bookings", "screenings", "boardings")
    paths = dict(mirrors or {})
    tables = {f: mirror_table(spark, root, f, paths) for f in feeds}
    airports = sized_broadcast(airport_lookup(read_feed(spark, root, "dict_items"),
                                              read_feed(spark, root, "facilities")))
    patches = stored_copy(backfill_catchup(tables, airports, now))
    for f in feeds:
        publish_patch(spark, root, f, patches.where(F.col("feed") == f).select("id", *ROUTE_COLUMNS),
                      paths)
    return patches


def backfill_range(arrivals: DataFrame, airports: DataFrame, start: dt.datetime,
                   end: dt.datetime) -> DataFrame:
    """Route patches for pending arrivals ingested within [start, end]."""
    rows = ingest_window(_pending(arrivals), start, end, end_inclusive=True)
    return route_patch(rows, airports, "qfjcdm", "ddjcdm", "arrivals")


def backfill_routes_range(spark: SparkSession, root: str,
                          start: dt.datetime = params.BATCH_START,
                          end: dt.datetime = dt.datetime(2024, 3, 31, 23, 59, 59),
                          mirror: str | None = None) -> DataFrame:
    """Fill the six route columns on pending arrivals ingested in a closed range.

    Without a mirror path the arrivals mirror is built from the feed first.
    """
    paths = {"arrivals": mirror} if mirror else {}
    airports = sized_broadcast(airport_lookup(read_feed(spark, root, "dict_items"),
                                              read_feed(spark, root, "facilities")))
    patches = stored_copy(backfill_range(mirror_table(spark, root, "arrivals", paths), airports, start, end))
    publish_patch(spark, root, "arrivals", patches.select("id", *ROUTE_COLUMNS), paths)
    return patches.select("id", *ROUTE_COLUMNS)


def inherit_routes_from_journeys(spark: SparkSession, root: str,
                                 mirrors: Mapping[str, str] | None = None) -> DataFrame:
    """Copy booking route codes and labels onto screening and boarding records of
    booked journeys and replace those mirror rows.

    A record chosen by several journeys takes the one whose booking has the
    greatest (ingest time, record id).
    """
    rec = stitch_latest_records(load_stages(spark, root, valid_only=False))
    booked = rec.where(F.col("booking.id").isNotNull())
    bk = F.struct(F.col("booking.ingested_at").alias("t"), F.col("booking.id").alias("b"),
                  F.col("booking.origin").alias("origin_code"), F.col("booking.dest").alias("dest_code"))
    picks = None
    for stage, feed in (("screening", "screenings"), ("boarding", "boardings")):
        part = (booked.where(F.col(f"{stage}.id").isNotNull())
                .select(F.lit(feed).alias("feed"), F.col(f"{stage}.id").alias("id"), bk.alias("bk")))
        picks = part if picks is None else picks.unionByName(part)
    chosen = (picks.groupBy("feed", "id").agg(F.max("bk").alias("bk"))
              .select("feed", "id", "bk.origin_code", "bk.dest_code"))
    airports = sized_broadcast(airport_lookup(read_feed(spark, root, "dict_items"),
                                              read_feed(spark, root, "facilities")))
    patches = stored_copy(with_route(chosen, airports, "origin_code", "dest_code"))
    paths = dict(mirrors or {})
    for feed in ("screenings", "boardings"):
        publish_patch(spark, root, feed, patches.where(F.col("feed") == feed).drop("feed"), paths,
                      null_overwrites=True)  # a label that no longer resolves goes
    return patches.select("feed", "id", "origin_code", "dest_code", *ROUTE_COLUMNS)


__all__ = [
    "PASSENGER_FEEDS", "mirror_rows", "mirror_feeds", "mirror_full", "mirror_arrivals_enriched",
    "tag_alert_sources", "propagate_tags", "alert_trail", "backfill_today", "backfill_catchup",
    "backfill_range", "apply_route_patches", "mirror_table", "publish_patch", "backfill_routes_today",
    "backfill_routes_catchup", "backfill_routes_range",
    "inherit_routes_from_journeys",
]
