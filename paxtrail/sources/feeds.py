"""Reading raw feeds and published tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paxtrail.sources.schemas import feed_schema
from paxtrail.sources.tables import read_table


def feed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw feed ``<root>/<name>.parquet`` with its declared all-string schema."""
    return spark.read.schema(feed_schema(name)).parquet(feed_path(root, name))


def read_feeds(spark: SparkSession, root: str, names: Sequence[str]) -> dict[str, DataFrame]:
    return {n: read_feed(spark, root, n) for n in names}


def scan_table(df: DataFrame, columns: Sequence[str], prefix: str = "") -> DataFrame:
    """Project ``columns`` and prefix every name so wide tables join without clashes."""
    return df.select([F.col(c).alias(f"{prefix}{c}") for c in columns])


def scan_published(spark: SparkSession, path: str, schema: StructType,
                   where: str | None = None, columns: Sequence[str] | None = None) -> DataFrame:
    """Read a published Parquet table back with a declared schema, filter and projection.

    A table that was never written reads as empty with the declared columns, so
    a first run of an incremental job needs no special case.
    """
    df = read_table(spark, path, schema)
    if where is not None:
        df = df.where(where)
    if columns is not None:
        df = df.select(*columns)
    return df
