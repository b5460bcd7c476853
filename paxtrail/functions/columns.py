"""Column expressions shared by every feed.

All raw feed columns arrive as strings. These helpers turn them into typed
values with built-in Spark expressions only, so every operator that uses them
stays inside whole-stage code generation and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw formats used by the upstream feeds.
FLIGHT_DATE_FORMAT = "dMMMyy"  # 15JAN24, 5Jan24; any letter case, yy = 20yy
AUDIT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"  # first 19 characters of xtLrsj / xtZhxgsj
EVENT_TIME_FORMAT = "yyyyMMddHHmmss"  # sctm, optm

# Alert categories and the flag column each one sets.
CATEGORY_FLAGS = {
    "flag_wanted": "在逃",
    "flag_watch": "布控",
    "flag_priority": "重点",
}

# Check-in gender codes and their display labels; anything else becomes ''.
GENDER_LABELS = {"M": "男性", "F": "女性", "C": "儿童"}


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def journey_key(doc: str | Column, flight_no: str | Column, flight_date: str | Column) -> Column:
    """upper(doc || flight || raw date); NULL when any part is NULL."""
    return F.upper(F.concat(_c(doc), _c(flight_no), _c(flight_date)))


def alert_key(doc: str | Column, flight_ref: str | Column) -> Column:
    """Matching key of an alert: document and flight reference without hyphens."""
    return F.upper(F.concat(_c(doc), F.translate(_c(flight_ref), "-", "")))


def flight_date(raw: str | Column) -> Column:
    """Parse a ddMMMyy flight date; NULL for anything that is not a real date."""
    r = _c(raw)
    return F.when(r.rlike("^[0-9]{1,2}[A-Za-z]{3}[0-9]{2}$"), F.try_to_date(r, FLIGHT_DATE_FORMAT))


def key_group(key: str | Column, day: str | Column) -> Column:
    """The group of tables by journey key that a row belongs to.

    It comes from the key alone, so equal keys always share it, whatever flight
    numbers and dates they were put together from: the last six characters if
    they can end a date (``5JAN24``), else ``other``. Rows without a key are
    grouped by their flight ``day``.
    """
    k = _c(key)
    end = F.right(k, F.lit(6))
    of_day = F.upper(F.right(F.date_format(_c(day), "ddMMMyy"), F.lit(6)))
    return F.coalesce(F.when(end.rlike("^[0-9][A-Z]{3}[0-9]{2}$"), end).when(k.isNull(), of_day), F.lit("other"))


def audit_time(raw: str | Column) -> Column:
    """Audit timestamps: the first 19 characters as yyyy-MM-dd HH:mm:ss, else NULL."""
    return F.try_to_timestamp(F.substring(_c(raw), 1, 19), F.lit(AUDIT_TIME_FORMAT))


def event_time(raw: str | Column) -> Column:
    """Event timestamps written as yyyyMMddHHmmss, else NULL."""
    return F.try_to_timestamp(_c(raw), F.lit(EVENT_TIME_FORMAT))


def division_code(doc: str | Column) -> Column:
    """Administrative division: the first six characters of a resident id."""
    return F.substring(_c(doc), 1, 6)


def valid_document(doc: str | Column) -> Column:
    """Capital-N passports or 18-character ids, counted untrimmed; NULL fails."""
    d = _c(doc)
    return F.coalesce(d.startswith("N") | (F.length(d) == 18), F.lit(False))


def colon_time(raw: str | Column) -> Column:
    """HHmm -> HH:mm without validation ('' -> ':', '930' -> '93:0')."""
    r = _c(raw)
    return F.concat(F.substring(r, 1, 2), F.lit(":"), F.substring(r, 3, 2))


def gender_label(code: str | Column) -> Column:
    """Decode a check-in gender code; unknown or NULL codes give ''."""
    c = _c(code)
    expr = F.when(F.lit(False), F.lit(""))
    for k, v in GENDER_LABELS.items():
        expr = expr.when(c == k, F.lit(v))
    return expr.otherwise(F.lit(""))


def ingest_prefilter(raw: str | Column, start: str | None = None, end: str | None = None,
                     end_inclusive: bool = False) -> Column:
    """A string range on the raw audit column that Parquet can push down.

    For readable values ``raw >= 'yyyy-MM-dd HH:mm:ss'`` is equivalent to the
    parsed comparison, so this prunes row groups without changing results; it
    is always combined with the exact parsed predicate.
    """
    r = _c(raw)
    cond = F.lit(True)
    if start is not None:
        cond = cond & (r >= F.lit(start))
    if end is not None:
        if end_inclusive:
            # p <= end  <=>  raw < end with one more character appended
            cond = cond & (r < F.lit(end + "￿"))
        else:
            cond = cond & (r < F.lit(end))
    return cond
