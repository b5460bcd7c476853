"""Aggregations: distinct dimensions, newest-row dedupe, traffic reports, feed
volumes, checkpoints and calendar totals.

Every aggregate here is partial-aggregation friendly (count, max of a struct,
count of distinct keys after a two-level group-by), so a skewed key is reduced
map-side before it is shuffled.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxtrail.functions import audit_time, flight_date, ingest_prefilter, journey_key, valid_document
from paxtrail.operators.filters import ingest_window
from paxtrail.operators.lookups import lookup_join, province_lookup, sized_broadcast, with_route


def distinct_dimension(df: DataFrame, columns: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Distinct tuples of ``columns`` (a list, or a mapping source -> output name)."""
    if isinstance(columns, Mapping):
        return df.select(*[F.col(s).alias(d) for s, d in columns.items()]).distinct()
    return df.select(*columns).distinct()


def dedupe_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
              columns: Sequence[str]) -> DataFrame:
    """One row per key set: the greatest ``order_by`` tuple (NULLs rank lowest).

    Implemented as ``max`` of a struct, a partial aggregate, so a key with
    millions of rows is combined map-side instead of being sorted in one task.
    """
    rec = F.struct(*order_by, *[c for c in columns if c not in order_by])
    best = df.groupBy(*keys).agg(F.max(rec).alias("__best"))
    return best.select(*keys, *[F.col(f"__best.{c}").alias(c) for c in columns])


# --------------------------------------------------------------------------
# flight-date prefilters
# --------------------------------------------------------------------------

def _case_variants(word: str) -> list[str]:
    out = [""]
    for ch in word:
        out = [p + c for p in out for c in {ch.lower(), ch.upper()}]
    return sorted(set(out))


def flight_day_literals(day: dt.date) -> list[str]:
    """Every raw ddMMMyy spelling that parses to ``day`` (any case, 1- or 2-digit day)."""
    days = {f"{day.day:02d}", str(day.day)}
    months = _case_variants(day.strftime("%b"))
    yy = f"{day.year % 100:02d}"
    return sorted(d + m + yy for d in days for m in months)


def on_flight_day(raw_col: str, day: dt.date) -> Column:
    """Rows whose raw flight date parses to ``day``; the literal list reaches the scan."""
    return F.col(raw_col).isin(flight_day_literals(day)) & (flight_date(raw_col) == F.lit(day))


def on_flight_days(raw_col: str, days) -> Column:
    """Rows whose raw flight date parses to one of ``days``; None stands for an
    unreadable date. The spellings of the real days reach the scan."""
    real = sorted({d for d in days if d is not None})
    cond = F.lit(False)
    if real:
        spellings = sorted({x for d in real for x in flight_day_literals(d)})
        cond = F.col(raw_col).isin(spellings) & flight_date(raw_col).isin(real)
    if any(d is None for d in days):
        cond = cond | flight_date(raw_col).isNull()
    return cond


def valid_bookings(bookings: DataFrame) -> DataFrame:
    """Bookings with a valid document and a real flight date, exact repeats once."""
    return (bookings.where(valid_document("zjhm"))
            .withColumn("flight_date", flight_date("flightDate"))
            .where(F.col("flight_date").isNotNull())
            .dropDuplicates(["rowkey"]))


# --------------------------------------------------------------------------
# daily and monthly reports
# --------------------------------------------------------------------------

def daily_flights(bookings: DataFrame, airports: DataFrame, day: dt.date,
                  run_time: dt.datetime) -> DataFrame:
    """Distinct flights booked to fly on ``day`` with schedule, airports and route."""
    rows = valid_bookings(bookings.where(on_flight_day("flightDate", day)))
    flights = rows.select(F.col("flightNo").alias("flight_no"), F.col("qfsj").alias("dep_time"),
                          F.col("ddsj").alias("arr_time"), F.col("qfjcdm").alias("origin"),
                          F.col("ddjcdm").alias("dest")).distinct()
    out = with_route(flights, airports)
    return out.select("flight_no", F.lit(day).alias("flight_date"), "dep_time", "arr_time",
                      "origin", "dest", "origin_name", "origin_province_code", "origin_province",
                      "dest_name", "dest_province_code", "dest_province",
                      F.lit(run_time).cast("timestamp").alias("computed_at"))


def _passenger_counts(rows: DataFrame, by: str = "flight_date") -> DataFrame:
    # distinct keys per date, with every NULL key of a date counting as one
    keyed = rows.select(by, journey_key("zjhm", "flightNo", "flightDate").alias("k")).distinct()
    return keyed.groupBy(by).agg(F.count(F.lit(1)).alias("passengers"))


def daily_passengers(bookings: DataFrame, day: dt.date, run_time: dt.datetime) -> DataFrame:
    """Distinct passengers (journey keys) booked to fly on ``day``; no row if none."""
    rows = valid_bookings(bookings.where(on_flight_day("flightDate", day)))
    return (_passenger_counts(rows)
            .select(F.date_format("flight_date", "yyyy-MM-dd").alias("id"), "flight_date",
                    "passengers", F.lit(run_time).cast("timestamp").alias("computed_at")))


def daily_passengers_all_days(bookings: DataFrame) -> DataFrame:
    """The passengers report for every flight day at once."""
    return (_passenger_counts(valid_bookings(bookings))
            .select(F.date_format("flight_date", "yyyy-MM-dd").alias("id"), "flight_date",
                    "passengers"))


def approx_daily_passengers(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct journey keys per flight day (HyperLogLog++, ``rsd`` error).

    No exact distinct is shuffled: each task keeps a fixed-size sketch per
    day, which is what makes it cheap on a year of bookings.
    """
    rows = (bookings.where(valid_document("zjhm"))
            .select(flight_date("flightDate").alias("flight_date"),
                    journey_key("zjhm", "flightNo", "flightDate").alias("k"))
            .where(F.col("flight_date").isNotNull()))
    return (rows.groupBy("flight_date")
            .agg((F.approx_count_distinct("k", rsd) + F.max(F.col("k").isNull().cast("int")))
                 .cast("double").alias("passengers_estimate"))
            .select(F.date_format("flight_date", "yyyy-MM-dd").alias("id"), "flight_date",
                    "passengers_estimate"))


def _destination_counts(rows: DataFrame, provinces: DataFrame) -> DataFrame:
    withp = lookup_join(rows.select("rowkey", "flight_date", "ddjcdm"), provinces, "ddjcdm",
                        {"province_code": "province_code", "province": "province"})
    return (withp.groupBy("flight_date", "province_code", "province")
            .agg(F.count(F.lit(1)).alias("bookings"))
            .select(F.concat("province_code", F.date_format("flight_date", "yyyy-MM-dd")).alias("id"),
                    "flight_date", "province_code", "province", "bookings"))


def daily_destinations(bookings: DataFrame, facilities: DataFrame, day: dt.date,
                       run_time: dt.datetime) -> DataFrame:
    """Booking rows per destination province for flights on ``day``."""
    rows = valid_bookings(bookings.where(on_flight_day("flightDate", day)))
    provinces = sized_broadcast(province_lookup(facilities))
    return (_destination_counts(rows, provinces)
            .withColumn("computed_at", F.lit(run_time).cast("timestamp")))


def daily_destinations_all_days(bookings: DataFrame, facilities: DataFrame) -> DataFrame:
    """The destinations report for every flight day at once."""
    provinces = sized_broadcast(province_lookup(facilities))
    return _destination_counts(valid_bookings(bookings), provinces)


def daily_feed_volume(feeds: Mapping[str, DataFrame], day: dt.date,
                      run_time: dt.datetime) -> DataFrame:
    """Raw rows ingested on ``day`` per feed; an empty feed gives 0."""
    prefix = day.strftime("%Y-%m-%d")
    out = None
    for name, df in feeds.items():
        part = (df.where(F.col("xtLrsj").startswith(prefix))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("feed"), F.lit(day).alias("period"), "rows",
                        F.lit(run_time).cast("timestamp").alias("computed_at")))
        out = part if out is None else out.unionByName(part)
    return out


def daily_feed_volume_all_days(feeds: Mapping[str, DataFrame], first_day: dt.date,
                               last_day: dt.date) -> DataFrame:
    """Raw rows per feed and ingest day over a range, zero for empty feed-days."""
    start = first_day.strftime("%Y-%m-%d 00:00:00")
    end = (last_day + dt.timedelta(days=1)).strftime("%Y-%m-%d 00:00:00")
    counts = None
    for name, df in feeds.items():
        t = audit_time("xtLrsj")
        part = (df.where(ingest_prefilter("xtLrsj", start, end) & t.isNotNull())
                .select(F.to_date(t).alias("period"))
                .where((F.col("period") >= F.lit(first_day)) & (F.col("period") <= F.lit(last_day)))
                .groupBy("period").agg(F.count(F.lit(1)).alias("rows"))
                .withColumn("feed", F.lit(name)))
        counts = part if counts is None else counts.unionByName(part)
    spark = counts.sparkSession
    # the (feed, day) grid is bounded by the parameters, not by the data
    grid = spark.createDataFrame([(n,) for n in feeds], "feed string").select(
        "feed", F.explode(F.sequence(F.lit(first_day), F.lit(last_day),
                                     F.expr("INTERVAL 1 DAY"))).alias("period"))
    return (grid.join(counts, ["feed", "period"], "left")
            .select("feed", "period", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def batch_feed_volume(feeds: Mapping[str, DataFrame], start: dt.datetime,
                      end: dt.datetime) -> DataFrame:
    """Rows per feed ingested in [start, end); feeds without rows are absent."""
    out = None
    for name, df in feeds.items():
        part = ingest_window(df, start, end).select(F.lit(name).alias("feed"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("feed").agg(F.count(F.lit(1)).alias("rows"))


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    y, m = int(month[:4]), int(month[4:6])
    start = dt.date(y, m, 1)
    end = dt.date(y + (m == 12), 1 if m == 12 else m + 1, 1)
    return start, end


def monthly_departures(boardings: DataFrame, month: str, run_time: dt.datetime) -> DataFrame:
    """Raw boarding rows whose flight date is in ``month`` (yyyyMM); one row, 0 if none."""
    start, end = month_bounds(month)
    d = flight_date("flightDate")
    return (boardings.where((d >= F.lit(start)) & (d < F.lit(end)))
            .agg(F.count(F.lit(1)).alias("departures"))
            .select(F.lit(month).alias("id"), "departures",
                    F.lit(run_time).cast("timestamp").alias("computed_at")))


def monthly_departures_all_months(boardings: DataFrame, first_month: str,
                                  last_month: str) -> DataFrame:
    """Monthly departures for every month in a range, zero for empty months."""
    start, _ = month_bounds(first_month)
    _, end = month_bounds(last_month)
    d = flight_date("flightDate")
    counts = (boardings.select(d.alias("d")).where((F.col("d") >= F.lit(start)) & (F.col("d") < F.lit(end)))
              .groupBy(F.date_format("d", "yyyyMM").alias("id"))
              .agg(F.count(F.lit(1)).alias("departures")))
    spark = boardings.sparkSession
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.lit(end - dt.timedelta(days=1)), F.expr("INTERVAL 1 MONTH"))).alias("m"))
    grid = months.select(F.date_format("m", "yyyyMM").alias("id"))
    return (grid.join(counts, "id", "left")
            .select("id", F.coalesce("departures", F.lit(0)).cast("long").alias("departures")))


def latest_checkpoint(log: DataFrame) -> DataFrame:
    """Greatest end time per pipeline id in the checkpoint log."""
    return log.groupBy("id").agg(F.max(F.to_timestamp("endtime", "yyyy-MM-dd HH:mm:ss")).alias("endtime"))


def table_inventory(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per table with its raw row count."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name.lower()).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out
