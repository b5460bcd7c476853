"""Traffic reports: daily flights, passengers, destinations and feed volumes,
monthly departures, their all-period backfills, the stage funnel and the
checked-in-but-not-boarded list.

Daily and monthly reports are published to period-partitioned tables. A run
replaces the period it was asked for, also with nothing, so a rerun neither
appends a duplicate nor keeps rows of a day that has become empty.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxtrail.functions import audit_time, flight_date, journey_key, key_group
from paxtrail.operators import aggregates as agg
from paxtrail.operators.aggregates import on_flight_day
from paxtrail.operators.lookups import airport_lookup, sized_broadcast
from paxtrail.plans import params
from paxtrail.plans.journeys import day_group
from paxtrail.sources.feeds import read_feed
from paxtrail.sources.schemas import DOCUMENT_COLUMN, PASSENGER_FEEDS, STAGE_FEEDS, VOLUME_FEEDS
from paxtrail.sources.tables import new_scratch_path, partition_dir_name


def _publish(df: DataFrame, target: str | None, name: str, period_col: str,
             period: dt.date | str) -> DataFrame:
    """Replace the rows of ``period`` in the report's table and read them back."""
    spark = df.sparkSession
    folder = f"{target or new_scratch_path(spark, name)}/{partition_dir_name(period_col, period)}"
    rows = df.drop(period_col)
    rows.write.mode("overwrite").parquet(folder)
    return (spark.read.schema(rows.schema).parquet(folder)
            .withColumn(period_col, F.lit(period).cast(df.schema[period_col].dataType)).select(*df.columns))


def daily_flights(spark: SparkSession, root: str, day: dt.date = params.REPORT_DAY,
                  run_time: dt.datetime = params.RUN_TIME, target: str | None = None) -> DataFrame:
    """Distinct flights booked for ``day`` with route labels; replaces that day's rows."""
    airports = sized_broadcast(airport_lookup(read_feed(spark, root, "dict_items"),
                                              read_feed(spark, root, "facilities")))
    rows = agg.daily_flights(read_feed(spark, root, "bookings"), airports, day, run_time)
    return _publish(rows, target, "daily_flights", "flight_date", day)


def daily_passengers(spark: SparkSession, root: str, day: dt.date = params.REPORT_DAY,
                     run_time: dt.datetime = params.RUN_TIME, target: str | None = None) -> DataFrame:
    """Distinct passengers booked for ``day``; replaces that day's row."""
    rows = agg.daily_passengers(read_feed(spark, root, "bookings"), day, run_time)
    return _publish(rows, target, "daily_passengers", "flight_date", day)


def daily_destinations(spark: SparkSession, root: str, day: dt.date = params.REPORT_DAY,
                       run_time: dt.datetime = params.RUN_TIME, target: str | None = None) -> DataFrame:
    """Booking rows per destination province for ``day``; replaces that day's rows."""
    rows = agg.daily_destinations(read_feed(spark, root, "bookings"),
                                  read_feed(spark, root, "facilities"), day, run_time)
    return _publish(rows, target, "daily_destinations", "flight_date", day)


def daily_feed_volume(spark: SparkSession, root: str, day: dt.date = params.REPORT_DAY,
                      run_time: dt.datetime = params.RUN_TIME, target: str | None = None) -> DataFrame:
    """Raw rows ingested on ``day`` in each of the seven feeds; replaces that day."""
    feeds = {f: read_feed(spark, root, f) for f in VOLUME_FEEDS}
    return _publish(agg.daily_feed_volume(feeds, day, run_time), target, "daily_feed_volume", "period", day)


def monthly_departures(spark: SparkSession, root: str, month: str | None = params.REPORT_MONTH,
                       run_time: dt.datetime = params.RUN_TIME, target: str | None = None) -> DataFrame:
    """Boarding rows flying in ``month`` (yyyyMM); replaces the month's row.

    None means the month containing yesterday.
    """
    month = month or f"{dt.date.today() - dt.timedelta(days=1):%Y%m}"
    rows = agg.monthly_departures(read_feed(spark, root, "boardings"), month, run_time)
    return _publish(rows, target, "monthly_departures", "id", month)


def daily_passengers_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The passengers report for every flight day at once."""
    return agg.daily_passengers_all_days(read_feed(spark, root, "bookings"))


def daily_destinations_all_days(spark: SparkSession, root: str) -> DataFrame:
    """The destinations report for every flight day at once."""
    return agg.daily_destinations_all_days(read_feed(spark, root, "bookings"),
                                           read_feed(spark, root, "facilities"))


def daily_feed_volume_all_days(spark: SparkSession, root: str, first_day: dt.date = params.FIRST_DAY,
                               last_day: dt.date = params.LAST_DAY) -> DataFrame:
    """Feed volume for every day in a range, zero for empty feed-days."""
    feeds = {f: read_feed(spark, root, f) for f in VOLUME_FEEDS}
    return agg.daily_feed_volume_all_days(feeds, first_day, last_day)


def monthly_departures_all_months(spark: SparkSession, root: str,
                                  first_month: str = params.FIRST_MONTH,
                                  last_month: str = params.LAST_MONTH) -> DataFrame:
    """Monthly departures for every month in a range, zero for empty months."""
    return agg.monthly_departures_all_months(read_feed(spark, root, "boardings"),
                                             first_month, last_month)


def approx_daily_passengers(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct passengers per flight day (relative error ``rsd``)."""
    return agg.approx_daily_passengers(read_feed(spark, root, "bookings"), rsd)


def journey_stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Per flight day, distinct journeys and how many reached each stage.

    A first group-by on (day, key) reduces every key to one row with one flag
    per stage (a partial aggregate, so placeholder keys collapse map-side);
    the second sums the flags per day.
    """
    parts = None
    for stage, feed in STAGE_FEEDS.items():
        doc = DOCUMENT_COLUMN[feed]
        df = read_feed(spark, root, feed).select(
            flight_date("flightDate").alias("flight_date"),
            journey_key(doc, "flightNo", "flightDate").alias("k"),
            F.lit(stage).alias("stage"))
        parts = df if parts is None else parts.unionByName(df)
    keyed = (parts.where(F.col("k").isNotNull() & F.col("flight_date").isNotNull())
             .groupBy("flight_date", "k")
             .agg(*[F.max((F.col("stage") == s).cast("int")).alias(s) for s in STAGE_FEEDS]))
    return keyed.groupBy("flight_date").agg(
        F.count(F.lit(1)).alias("journeys"),
        F.sum("booking").cast("long").alias("booked"),
        F.sum("checkin").cast("long").alias("checked_in"),
        F.sum("screening").cast("long").alias("screened"),
        F.sum("boarding").cast("long").alias("boarded"))


def checked_in_not_boarded(spark: SparkSession, root: str,
                           day: dt.date = params.REPORT_DAY) -> DataFrame:
    """Journeys checked in for ``day`` with no boarding record.

    Equal keys share their group, so the boardings side is cut to the day's
    group before the anti-join.
    """
    def keyed(feed: str) -> DataFrame:
        return (read_feed(spark, root, feed)
                .select("flightDate", journey_key("cNumber", "flightNo", "flightDate").alias("journey_key"),
                        "rowkey", audit_time("xtLrsj").alias("ingested_at"))
                .where(F.col("journey_key").isNotNull()))
    checkins = keyed("checkins").where(on_flight_day("flightDate", day))
    boarded = (keyed("boardings").where(key_group("journey_key", flight_date("flightDate")) == day_group(day))
               .select("journey_key").distinct())
    open_ = checkins.join(boarded, "journey_key", "left_anti")
    return open_.groupBy("journey_key").agg(
        F.max(F.struct("ingested_at", "rowkey")).getField("rowkey").alias("checkin_id"),
        F.count_distinct("rowkey").alias("checkins"))


def late_stage_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per passenger feed and flight day: rows, rows ingested after their flight
    day, and the largest lag in days.

    This is the evidence for how far back an incremental read must reach: a
    record ingested days after its flight must still find its journey, which
    is why the journey refresh re-stitches touched keys from their history.
    Rows with an unreadable flight date or ingest time are left out.
    """
    out = None
    for feed in PASSENGER_FEEDS:
        df = read_feed(spark, root, feed).select(
            flight_date("flightDate").alias("flight_date"),
            F.to_date(audit_time("xtLrsj")).alias("ingest_day"))
        part = (df.where(F.col("flight_date").isNotNull() & F.col("ingest_day").isNotNull())
                .withColumn("lag", F.datediff("ingest_day", "flight_date"))
                .groupBy("flight_date")
                .agg(F.count(F.lit(1)).alias("rows"),
                     F.count_if(F.col("lag") > 0).alias("late_rows"),
                     F.max("lag").alias("max_lag_days"))
                .select(F.lit(feed).alias("feed"), "flight_date", "rows", "late_rows", "max_lag_days"))
        out = part if out is None else out.unionByName(part)
    return out
