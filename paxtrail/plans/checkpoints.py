"""The checkpoint log of the polling jobs and incremental reads.

The log holds rows ``(id, endtime, tjzq)``: pipeline, position reached and
when the run finished, all as ``yyyy-MM-dd HH:mm:ss`` text. A pipeline's
position is the greatest ``endtime`` of its id. New rows are appended only
after a run's data write has committed, so a run that fails leaves the old
position and its rerun starts from there; keyed merges absorb the overlap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paxtrail.functions import audit_time
from paxtrail.operators.aggregates import latest_checkpoint
from paxtrail.operators.filters import ingest_window
from paxtrail.plans import params
from paxtrail.sources.feeds import read_feed
from paxtrail.sources.schemas import feed_schema
from paxtrail.sources.tables import new_scratch_path, path_exists

_FMT = "%Y-%m-%d %H:%M:%S"


class CheckpointLog:
    """A checkpoint log: an optional read-only history plus an appendable table."""

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    @classmethod
    def over_feed(cls, spark: SparkSession, root: str, path: str | None = None) -> CheckpointLog:
        """A log whose history is the ``run_log`` feed and whose new rows go to ``path``."""
        return cls(spark, path or new_scratch_path(spark, "run_log"),
                   read_feed(spark, root, "run_log"))

    def table(self) -> DataFrame:
        """The whole log: history plus appended rows."""
        schema = feed_schema("run_log")
        parts = []
        if self.base is not None:
            parts.append(self.base.select(*schema.fieldNames()))
        if path_exists(self.spark, self.path):
            parts.append(self.spark.read.schema(schema).parquet(self.path))
        if not parts:
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def position(self, pipeline: str) -> dt.datetime | None:
        """Greatest end time of ``pipeline``; None when it never ran.

        This single value is the only thing the polling jobs collect.
        """
        row = (latest_checkpoint(self.table()).where(F.col("id") == F.lit(pipeline))
               .select("endtime").first())
        return None if row is None else row["endtime"]

    def advance(self, pipeline: str, run_start: dt.datetime,
                finished_at: dt.datetime | None = None) -> None:
        """Append ``(pipeline, run_start, finished_at)``; call after the data write."""
        finished_at = finished_at or dt.datetime.now().replace(microsecond=0)
        row = self.spark.createDataFrame(
            [(pipeline, run_start.strftime(_FMT), finished_at.strftime(_FMT))], feed_schema("run_log"))
        row.coalesce(1).write.mode("append").parquet(self.path)


def read_increment(df: DataFrame, log: CheckpointLog, pipeline: str = params.JOURNEYS_PIPELINE,
                   overlap: dt.timedelta = params.OVERLAP, raw_col: str = "xtLrsj") -> DataFrame:
    """Rows ingested at or after the pipeline's position minus ``overlap``; no upper bound.

    Without a position every row with a readable ingest time is read.
    """
    pos = log.position(pipeline)
    if pos is None:
        return df.where(audit_time(raw_col).isNotNull())
    return ingest_window(df, start=pos - overlap, raw_col=raw_col)
