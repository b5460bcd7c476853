"""Row filters used by the jobs: document validity, soft deletes, ingest windows,
flight periods and rows still waiting for enrichment."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paxtrail.functions import audit_time, flight_date, ingest_prefilter, valid_document

TimeLike = str | dt.datetime | None


def _ts_text(t: TimeLike) -> str | None:
    if t is None:
        return None
    if isinstance(t, dt.datetime):
        return t.strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(t, dt.date):
        return t.strftime("%Y-%m-%d 00:00:00")
    return str(t)


def valid_documents(df: DataFrame, col: str, dedupe_on: Sequence[str] | None = None) -> DataFrame:
    """Keep rows whose document starts with capital N or has exactly 18 characters.

    Identical rows then count once. ``dedupe_on`` names columns that identify
    a row (the record id of a feed whose equal ids are copies), which keeps the
    shuffle narrow; by default whole rows are compared.
    """
    kept = df.where(valid_document(col))
    return kept.dropDuplicates(list(dedupe_on)) if dedupe_on else kept.dropDuplicates()


def active_rows(df: DataFrame, flag_col: str = "xtZxbz") -> DataFrame:
    """Keep rows whose soft-delete flag is exactly '0'; NULL and other values drop."""
    return df.where(F.col(flag_col) == F.lit("0"))


def ingest_window(df: DataFrame, start: TimeLike = None, end: TimeLike = None,
                  end_inclusive: bool = False, raw_col: str = "xtLrsj") -> DataFrame:
    """Rows whose ingest time (first 19 characters of ``raw_col``) is in the window.

    ``start`` is inclusive; ``end`` is exclusive unless ``end_inclusive``. Rows
    with an unreadable ingest time drop whenever a bound is given. A string
    range on the stored column is added so the bound reaches the Parquet scan.
    """
    s, e = _ts_text(start), _ts_text(end)
    if s is None and e is None:
        return df
    t = audit_time(raw_col)
    cond = ingest_prefilter(raw_col, s, e, end_inclusive) & t.isNotNull()
    if s is not None:
        cond = cond & (t >= F.to_timestamp(F.lit(s)))
    if e is not None:
        cond = cond & ((t <= F.to_timestamp(F.lit(e))) if end_inclusive
                       else (t < F.to_timestamp(F.lit(e))))
    return df.where(cond)


def period_bounds(grain: str, as_of: dt.date | None = None) -> tuple[dt.date, dt.date]:
    """Half-open [start, end) of the day or month containing ``as_of`` minus one day."""
    as_of = as_of or dt.date.today()
    day = as_of - dt.timedelta(days=1)
    if grain == "day":
        return day, day + dt.timedelta(days=1)
    if grain == "month":
        start = day.replace(day=1)
        nxt = (start.replace(year=start.year + 1, month=1) if start.month == 12
               else start.replace(month=start.month + 1))
        return start, nxt
    raise ValueError(f"grain must be 'day' or 'month', not {grain!r}")


def period_slice(df: DataFrame, raw_col: str = "flightDate", grain: str = "day",
                 as_of: dt.date | None = None) -> DataFrame:
    """Rows whose parsed flight date falls in one day or calendar month."""
    start, end = period_bounds(grain, as_of)
    d = flight_date(raw_col)
    return df.where((d >= F.lit(start)) & (d < F.lit(end)))


def pending_rows(df: DataFrame, marker: str = "origin_name", scope: Column | None = None) -> DataFrame:
    """Rows not yet enriched (``marker`` is NULL), optionally within a scope."""
    cond = F.col(marker).isNull()
    if scope is not None:
        cond = cond & scope
    return df.where(cond)
