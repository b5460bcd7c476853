"""Dimension lookups: the code dictionary and the facilities table.

Lookups are reduced to one row per code before they are joined, so a code
with several labels never multiplies rows. They are broadcast only after a
row count proves them small; beyond the bound they fall back to a shuffle
join, so a dictionary that grows with the data cannot exhaust executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.operators.filters import active_rows

# Dictionary domains (dictLabel values) used by the jobs.
AIRPORT_DOMAIN = "DB_YW_JCDM"
DOC_TYPE_DOMAIN = "DB_GA_ZJLX"
DIVISION_DOMAIN = "DB_GA_XZQH"

# Largest lookup, in rows, that is broadcast to every executor, and the byte
# budget under which the planner's own size estimate is enough proof.
BROADCAST_MAX_ROWS = 2_000_000
BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int | None:
    """The optimizer's size estimate of ``df``'s plan, in bytes.

    For plans of scans, filters, projections and aggregates it is derived
    from the input files and does not shrink below the real output.
    """
    try:
        return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    except Exception:
        return None


def sized_broadcast(dim: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                    max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``dim`` for broadcast only when it is proven small.

    The planner's size estimate settles most lookups without running a job;
    otherwise a count reads at most ``max_rows + 1`` rows of the reduced
    lookup. Larger lookups are returned unchanged and join by shuffle.
    """
    est = estimated_bytes(dim)
    if est is not None and est <= max_bytes:
        return F.broadcast(dim)
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def dictionary_lookup(dictionary: DataFrame, domain: str, code: str = "code",
                      label: str = "label") -> DataFrame:
    """One row per live code of a domain with its smallest label."""
    return (
        active_rows(dictionary)
        .where(F.col("dictLabel") == F.lit(domain))
        .groupBy(F.col("itemValue").alias(code))
        .agg(F.min("itemName").alias(label))
    )


def province_lookup(facilities: DataFrame) -> DataFrame:
    """One row per airport code with its smallest (province code, province) pair.

    Rows without a province code carry no province and are skipped; for one
    code a named province is preferred to a NULL name.
    """
    return (
        facilities.where(F.col("sfxzqh").isNotNull()).groupBy(F.col("jcszdm").alias("code"))
        .agg(F.min(F.struct("sfxzqh", F.col("sfm").isNull().alias("no_name"), "sfm")).alias("p"))
        .select("code", F.col("p.sfxzqh").alias("province_code"), F.col("p.sfm").alias("province"))
    )


def airport_lookup(dictionary: DataFrame, facilities: DataFrame) -> DataFrame:
    """Airport code -> name (dictionary) and province (facilities), full outer joined."""
    names = dictionary_lookup(dictionary, AIRPORT_DOMAIN, "code", "name")
    provinces = province_lookup(facilities)
    return names.join(provinces, "code", "full")


def counter_lookup(facilities: DataFrame) -> DataFrame:
    """Check-in counter code -> smallest non-NULL counter name."""
    return (facilities.groupBy(F.col("zjgt_pid").alias("code"))
            .agg(F.min("zjgt").alias("name")).where(F.col("code").isNotNull()))


def lane_lookup(facilities: DataFrame) -> DataFrame:
    """Security lane code -> smallest non-NULL lane name."""
    return (facilities.groupBy(F.col("ajtdh").alias("code"))
            .agg(F.min("ajtdmc").alias("name")).where(F.col("code").isNotNull()))


def lookup_join(df: DataFrame, lookup: DataFrame, code_col: str, renames: dict[str, str],
                lookup_code: str = "code") -> DataFrame:
    """Left-join a one-row-per-code lookup on ``df[code_col]``, renaming its columns.

    Row count is unchanged because the lookup is unique per code; NULL or
    unknown codes give NULL labels.
    """
    tag = f"__lk_{code_col}"
    right = lookup.select(F.col(lookup_code).alias(tag),
                          *[F.col(src).alias(dst) for src, dst in renames.items()])
    return df.join(right, df[code_col] == right[tag], "left").drop(tag)


ROUTE_COLUMNS = ["origin_name", "origin_province_code", "origin_province",
                 "dest_name", "dest_province_code", "dest_province"]


def with_route(df: DataFrame, airports: DataFrame, origin_col: str = "origin",
               dest_col: str = "dest") -> DataFrame:
    """Add the six route columns for an origin and a destination airport code."""
    out = lookup_join(df, airports, origin_col, {"name": "origin_name",
                                                 "province_code": "origin_province_code",
                                                 "province": "origin_province"})
    return lookup_join(out, airports, dest_col, {"name": "dest_name",
                                                 "province_code": "dest_province_code",
                                                 "province": "dest_province"})
