"""Small helpers for building raw feed rows and comparing results."""

from __future__ import annotations

import datetime as dt
import decimal

from pyspark.sql import DataFrame, SparkSession

from paxtrail.sources.schemas import feed_schema


def raw_rows(spark: SparkSession, feed: str, rows: list[dict]) -> DataFrame:
    """A raw feed DataFrame with every column NULL except the given ones."""
    names = feed_schema(feed).fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], feed_schema(feed))


def norm(v):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).strftime("%Y-%m-%d %H:%M:%S")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def rows_of(rows) -> list[tuple]:
    out = [tuple(norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))
