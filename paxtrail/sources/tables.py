"""Published tables on plain Parquet: keyed replace, upsert and period appends.

A published table is a folder of Parquet files, split by one column if it is
large. Parquet has no MERGE, so a keyed write reads the partitions that its rows
touch, merges them, stores the result beside the table (``<table>_merged``) and then
writes that copy over those partitions with Spark's partition overwrite. The
copy does not depend on the table any more. So if a job dies while it overwrites, the next
write to the table first repeats that step; merges are idempotent, so the job itself is simply run again.
Readers should wait for the writing job to end.

Patches for ids whose record has not arrived (tags, for example) wait in a table of
their own, ``<table>_waiting``, and join their record when it comes, so no row
ever moves between partitions.

The scratch area for tables a job creates on its own comes from the session's
``spark.checkpoint.dir``, which on a cluster names a shared folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Tables beside a published one: merges on their way into it, and patches without a record.
MERGED, WHOLE, WAITING = "_merged", "_whole", "_waiting"
#: Marks a copy that has been written over its table.
PUBLISHED = "_PUBLISHED"
_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


# --------------------------------------------------------------------------
# file-system helpers (Hadoop API, so any cluster file system works)
# --------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when anything exists at ``path``."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when the table at ``path`` holds files; one split by a column has none before its first row."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and any(s.getPath().getName()[0] not in "._" for s in fs.listStatus(p))


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def scratch_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When the setting is absent and Spark runs in local mode, a fresh temporary
    folder is set as the checkpoint directory; on a cluster the setting is
    required, because a machine-local folder is not visible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local") or master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job scratch tables")
    root = tempfile.mkdtemp(prefix="paxtrail-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """A folder that no other run uses, under the shared scratch root."""
    return f"{scratch_root(spark)}/paxtrail-{uuid.uuid4().hex}/{name}"


def stored_copy(df: DataFrame, name: str = "copy") -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Unlike a cache it outlives executors and the tables that ``df`` was read from.
    """
    path = new_scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


# --------------------------------------------------------------------------
# reading and publishing
# --------------------------------------------------------------------------

def partition_column(spark: SparkSession, path: str) -> str | None:
    """The column that the table at ``path`` is split by, if any."""
    return next((name.partition("=")[0] for name in _children(spark, path) if "=" in name), None)


def partition_dir_name(col: str, value) -> str:
    """Folder name of a partition value, as Spark writes it."""
    if value is None:
        return f"{col}={_DEFAULT_PARTITION}"
    return f"{col}={value.isoformat() if hasattr(value, 'isoformat') else value}"


def read_table(spark: SparkSession, path: str, schema: StructType | None = None,
               values: Sequence | None = None) -> DataFrame:
    """Rows of the published table at ``path``, optionally of some partitions only.

    With a ``schema`` a table that was never written reads as empty; without one
    the columns are those of all files, as later jobs may have added some.
    """
    if not table_exists(spark, path):
        if schema is None:
            raise FileNotFoundError(f"no table at {path}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read.option("mergeSchema", "true")
    rows = reader.parquet(path)
    if values is not None:
        col = F.col(partition_column(spark, path))
        rows = rows.where(col.isin([v for v in values if v is not None]) | (col.isNull() & F.lit(None in values)))
    return rows if schema is None else rows.select(*schema.fieldNames())


def _stored_rows(spark: SparkSession, path: str, by: str, values: set, like: DataFrame) -> DataFrame:
    """Rows of some partitions; only their folders are listed and opened. Without any, no rows shaped ``like`` others."""
    folders = [f for v in values if path_exists(spark, f := f"{path}/{partition_dir_name(by, v)}")]
    if not folders:
        return like.limit(0)
    rows = spark.read.option("mergeSchema", "true").option("basePath", path).parquet(*folders)
    return rows.withColumn(by, F.col(by).cast(like.schema[by].dataType))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The table at ``path`` with the patches that still wait for their record as stub rows."""
    rows = read_table(spark, path)
    if table_exists(spark, path + WAITING):
        rows = rows.unionByName(read_table(spark, path + WAITING), allowMissingColumns=True)
    return rows


def _overwrite(spark: SparkSession, path: str, kind: str, by: str | None) -> None:
    """Write a stored copy over its partitions of the table, or over the whole table."""
    rows = spark.read.parquet(path + kind)
    writer = rows.write
    if by in rows.columns:  # ranges, so that tasks write few partitions and a large one has many tasks
        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # a stated number is not merged: opening files is slow
        writer = rows.repartitionByRange(tasks, by, rows.columns[0]).write.partitionBy(by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static" if kind == WHOLE else "dynamic").parquet(path)
    fs, marker = _fs(spark, f"{path}{kind}/{PUBLISHED}")
    fs.create(marker).close()


def finish_publishing(spark: SparkSession, path: str, by: str | None = None) -> None:
    """Repeat the last overwrite of the table at ``path`` if it was interrupted."""
    for kind in (MERGED, WHOLE):
        if path_exists(spark, f"{path}{kind}/_SUCCESS") and not path_exists(spark, f"{path}{kind}/{PUBLISHED}"):
            _overwrite(spark, path, kind, by or partition_column(spark, path))


def _write_new(rows: DataFrame, path: str, by: str) -> None:
    """Write partitions that the table does not have yet; a repeated write replaces them.

    Nothing stored can be lost, so no copy is needed. Rows are dealt by partition, and
    adaptive execution splits a large one over several tasks.
    """
    (rows.hint("rebalance", by).write.partitionBy(by).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def publish(rows: DataFrame, path: str, by: str | None = None, whole: bool = False,
            replaced: Sequence = ()) -> None:
    """Replace the partitions that ``rows`` has, or the ``whole`` table.

    ``rows`` may come from the table itself. Partitions named in ``replaced`` that
    ``rows`` lacks are emptied.
    """
    spark, kind = rows.sparkSession, WHOLE if whole or not by else MERGED
    finish_publishing(spark, path, by)
    rows.write.mode("overwrite").parquet(path + kind)
    _overwrite(spark, path, kind, by)
    if by and replaced:
        kept = partition_values(spark.read.schema(rows.schema).parquet(path + kind), by)
        nothing = spark.createDataFrame([], rows.drop(by).schema)
        for value in set(replaced) - kept:
            if path_exists(spark, folder := f"{path}/{partition_dir_name(by, value)}"):
                nothing.write.mode("overwrite").parquet(folder)


def partition_values(rows: DataFrame, by: str) -> set:
    """The partitions that ``rows`` belong to: days or key groups, bounded by the calendar."""
    return {r[0] for r in rows.select(by).distinct().collect()}


def write_table(rows: DataFrame, path: str, by: str | None = None) -> DataFrame:
    """Replace the whole table at ``path`` with ``rows``, which do not come from it."""
    if by and any(path_exists(rows.sparkSession, p) for p in (path, path + WHOLE)):
        publish(rows, path, by, whole=True)
    elif by:
        _write_new(rows, path, by)
    else:
        rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


# --------------------------------------------------------------------------
# keyed merges (pure DataFrame -> DataFrame)
# --------------------------------------------------------------------------

def one_of_each(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """One row for each key, NULL included.

    Rows are only sorted by key, while ``dropDuplicates`` also aggregates each of their columns.
    """
    nth = F.row_number().over(Window.partitionBy(*key).orderBy(*key))
    return rows.withColumn("__nth", nth).where("__nth = 1").drop("__nth")


def replace_rows(target: DataFrame, rows: DataFrame, key: Sequence[str] | str = "id") -> DataFrame:
    """Insert ``rows`` or replace whole stored rows with the same key.

    Columns absent from the new rows are lost (NULL) on replaced rows.
    Replaying the same rows gives the same table.
    """
    key = [key] if isinstance(key, str) else list(key)
    new = one_of_each(rows, key)
    kept = target.join(bounded_broadcast(new.select(*key)), key, "left_anti")
    return kept.unionByName(new, allowMissingColumns=True).select(
        *target.columns, *[c for c in new.columns if c not in target.columns])


#: Largest patch or key set, in estimated bytes, that a merge broadcasts.
MERGE_BROADCAST_MAX_BYTES = 64 * 1024 * 1024


def bounded_broadcast(df: DataFrame, max_bytes: int = MERGE_BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast if the planner's size estimate, an upper bound, is small.

    Rows that did not come from files have no estimate; a bounded count settles those.
    Otherwise it gets no hint, and adaptive execution decides by the real size.
    """
    size = int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    if size >= 1 << 62:
        width = df._jdf.schema().defaultSize()
        size = width * df.limit(max_bytes // width + 1).count()
    return F.broadcast(df) if size <= max_bytes else df


def upsert_rows(target: DataFrame, patch: DataFrame, key: Sequence[str] | str = "id",
                null_overwrites: bool = False) -> DataFrame:
    """Insert rows or update only the supplied columns, adding new columns.

    A NULL in the patch leaves the stored value unless ``null_overwrites``;
    ``''`` is a value. Ids only in the patch become stub rows. Applying the
    same patch twice changes nothing.

    The stored table is never shuffled for a small patch: it left-joins the
    patch (broadcast when a bounded count allows), and the stub ids come from
    a semi-join of the stored key column alone against the patch keys.
    """
    key = [key] if isinstance(key, str) else list(key)
    p = one_of_each(patch, key)
    p = p.select(*key, *[F.col(c).alias(f"__p_{c}") for c in p.columns if c not in key],
                 F.lit(True).alias("__in_patch"))
    p = bounded_broadcast(p)
    updated = target.join(p, key, "left")
    existing = target.select(*key).join(p.select(*key), key, "left_semi")
    stubs = p.join(existing, key, "left_anti")
    cols_updated, cols_stub = [], []
    for c in target.columns:
        if c in key:
            cols_updated.append(F.col(c))
            cols_stub.append(F.col(c))
        elif c in patch.columns:
            pc = F.col(f"__p_{c}")
            cols_updated.append((F.when(F.col("__in_patch"), pc).otherwise(F.col(c)) if null_overwrites
                                 else F.coalesce(pc, F.col(c))).alias(c))
            cols_stub.append(pc.alias(c))
        else:
            cols_updated.append(F.col(c))
            cols_stub.append(F.lit(None).cast(target.schema[c].dataType).alias(c))
    for c in patch.columns:
        if c not in target.columns and c not in key:
            cols_updated.append(F.col(f"__p_{c}").alias(c))
            cols_stub.append(F.col(f"__p_{c}").alias(c))
    return updated.select(*cols_updated).unionByName(stubs.select(*cols_stub))


def merge_fill_missing(stored: DataFrame, batch: DataFrame, key: Sequence[str] | str = "journey_key",
                       list_cols: Sequence[str] = ("ids",)) -> DataFrame:
    """Merge by key where stored values win and the batch only fills NULLs.

    Array columns in ``list_cols`` accumulate as sorted distinct unions.
    """
    key = [key] if isinstance(key, str) else list(key)
    b = batch.select(*key, *[F.col(c).alias(f"__b_{c}") for c in batch.columns if c not in key])
    joined = stored.join(b, key, "full")
    cols = []
    for c in stored.columns:
        if c in key:
            cols.append(F.col(c))
        elif c in list_cols:
            empty = F.array().cast(stored.schema[c].dataType)
            cols.append(F.array_sort(F.array_distinct(F.array_union(
                F.coalesce(F.col(c), empty), F.coalesce(F.col(f"__b_{c}"), empty)))).alias(c))
        elif c in batch.columns:
            cols.append(F.coalesce(F.col(c), F.col(f"__b_{c}")).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


# --------------------------------------------------------------------------
# sinks
# --------------------------------------------------------------------------

Merge = Callable[[DataFrame, DataFrame, Sequence[str]], DataFrame]


def _write_by_key(spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str] | str, merge: Merge,
                  by: str | None, keeps_columns: bool, read_back: bool = True) -> DataFrame | None:
    """Merge ``rows`` into the table at ``path`` by ``key``; of a split table only touched partitions change."""
    key = [key] if isinstance(key, str) else list(key)
    finish_publishing(spark, path, by)
    if not table_exists(spark, path):
        write_table(one_of_each(rows, key), path, by)
    elif (by := partition_column(spark, path)) is None:
        publish(merge(read_table(spark, path), rows, key), path)
    elif by in rows.columns:
        _arrive(spark, path, rows, key, merge, by, keeps_columns)
    else:
        _patch(spark, path, stored_copy(rows, "patch"), key, merge, by)
    if read_back:
        return read_published(spark, path) if table_exists(spark, path) else rows.limit(0)


def _arrive(spark: SparkSession, path: str, rows: DataFrame, key: list[str], merge: Merge, by: str,
            keeps_columns: bool) -> None:
    """Merge records, which name their partition, and whatever waited for them."""
    waiting, found = path + WAITING, None
    if table_exists(spark, waiting):
        finish_publishing(spark, waiting)
        found = stored_copy(read_table(spark, waiting).join(rows.select(*key), key, "left_semi"), "arrived")
        found = None if found.isEmpty() else found
    if found is not None and keeps_columns:
        rows = upsert_rows(one_of_each(rows, key), found, key)
    if not (values := partition_values(rows, by)):
        return
    if any(path_exists(spark, f"{path}/{partition_dir_name(by, v)}") for v in values):
        publish(merge(_stored_rows(spark, path, by, values, rows), rows, key), path, by, replaced=values)
    else:
        _write_new(one_of_each(rows, key), path, by)
    if found is not None:  # only now: if the job dies before this, its rerun finds them again
        publish(read_table(spark, waiting).join(found.select(*key), key, "left_anti"), waiting)


def _patch(spark: SparkSession, path: str, patch: DataFrame, key: list[str], merge: Merge, by: str) -> None:
    """Merge columns of records that are stored in any partition; others wait."""
    stored = read_table(spark, path).select(*key, by)
    known = stored_copy(stored.join(bounded_broadcast(patch.select(*key)), key, "left_semi"), "known")
    if values := partition_values(known, by):
        ours = patch.join(known.select(*key), key, "left_semi")
        publish(merge(_stored_rows(spark, path, by, values, known), ours, key), path, by)
    others = patch.join(known.select(*key), key, "left_anti")
    if not others.isEmpty():
        _write_by_key(spark, path + WAITING, others, key, merge, None, True)


def replace_by_id(spark: SparkSession, path: str, rows: DataFrame, key: Sequence[str] | str = "id",
                  partition_by: str | None = None, read_back: bool = True) -> DataFrame | None:
    """Replace rows of the table at ``path`` by key; a new table is split by ``partition_by``.

    Returns the table, unless ``read_back`` is off: finding its columns opens all its files.
    """
    return _write_by_key(spark, path, rows, key, replace_rows, partition_by, False, read_back)


def upsert_by_id(spark: SparkSession, path: str, patch: DataFrame, key: Sequence[str] | str = "id",
                 null_overwrites: bool = False, partition_by: str | None = None, read_back: bool = True) -> DataFrame | None:
    """Upsert a patch into the table at ``path``; a new table is split by ``partition_by``.

    Returns the table, unless ``read_back`` is off: finding its columns opens all its files.
    """
    def merge(stored: DataFrame, rows: DataFrame, by: Sequence[str]) -> DataFrame:
        return upsert_rows(stored, rows, by, null_overwrites)
    return _write_by_key(spark, path, patch, key, merge, partition_by, True, read_back)


def append_period(rows: DataFrame, path: str, period_col: str) -> None:
    """Append report rows, replacing any stored rows of the same periods.

    The table is partitioned by ``period_col`` and written with dynamic
    partition overwrite, so only the periods present in ``rows`` change and a
    rerun of a period never duplicates it.
    """
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(period_col).parquet(path))


def append_rows(rows: DataFrame, path: str) -> None:
    """Append rows without a key."""
    rows.write.mode("append").parquet(path)


def append_to_catalog(rows: DataFrame, table: str, path: str | None = None) -> None:
    """Append rows to a named catalog table, creating it (optionally at ``path``)."""
    spark = rows.sparkSession
    if spark.catalog.tableExists(table):
        stored = spark.table(table).columns  # insertInto goes by position
        rows.select(*stored).write.mode("append").insertInto(table)
    else:
        w = rows.write.mode("append").format("parquet")
        if path is not None:
            w = w.option("path", path)
        w.saveAsTable(table)


def export_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Overwrite a relational table with ``rows`` over JDBC."""
    rows.write.mode("overwrite").jdbc(url, table, properties=properties or {})
