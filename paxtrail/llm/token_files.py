"""Token files: flat unsigned integers with 64-bit document offsets beside them.

A data set is one folder. Each shard has ``<name>.tokens``, the ids of its
documents end to end as little-endian integers of 2 bytes (4 if the vocabulary
needs them), and ``<name>.index``, pairs of 64-bit integers: a document's id
and where its tokens end in the shard. Shards hold ascending ranges of
document ids. The manifest has one row for each shard; its ``base`` is the
number of tokens in all earlier shards, so ``base`` plus the local offset is a
document's place in the whole.

A task that runs twice writes a second pair of files, and only the pair of the
attempt that Spark committed is in the manifest. NULL and empty texts hold just
the end id. Rows without an id come last; the index holds the largest integer for
them. Repeated ids are documents of their own. An empty table gives an empty manifest.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paxtrail.llm.shared import cut
from paxtrail.llm.tokens import codec
from paxtrail.sources.tables import new_scratch_path

#: Bytes of tokens that a reader turns into rows at a time.
READ_AT_ONCE = 8 << 20
#: Stands for a missing id.
LAST = (1 << 63) - 1


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder.replace("file:/", "file:///", 1) if folder.startswith("file:/") and not folder.startswith("file://") else folder)
    return fs.LocalFileSystem(), folder


def write(docs: DataFrame, vocabulary: str, end_id: int, folder: str | None = None) -> DataFrame:
    """Encode ``text`` of ``docs``, append ``end_id`` and write the files in order of ``doc_id``.

    Returns the manifest: folder, name, width, n_docs, n_tokens and base.
    """
    folder = folder or new_scratch_path(docs.sparkSession, "tokens")

    def shard(batches):
        by, name = codec(vocabulary), uuid.uuid4().hex
        store, path = _store(folder)
        store.create_dir(path)
        n_docs = n_tokens = 0
        first = None
        end = np.array([end_id], by.width).tobytes()
        with store.open_output_stream(f"{path}/{name}.tokens") as tokens, store.open_output_stream(f"{path}/{name}.index") as index:
            for batch in batches:
                rows = []
                for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                    data = by.packed(text.as_py()) + end
                    tokens.write(data)
                    n_tokens += len(data) // by.width.itemsize
                    rows.append((doc, n_tokens))
                if rows:
                    first = rows[0][0] if first is None else first
                    index.write(np.array(rows, "<i8").tobytes())
                    n_docs += len(rows)
        if n_docs:
            yield pa.RecordBatch.from_pydict({"first": [first], "name": [name], "width": [by.width.itemsize], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    ordered = (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    shards = cut(ordered.mapInArrow(shard, "first long, name string, width long, n_docs long, n_tokens long"))
    before = Window.orderBy("first", "name").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    return shards.select(F.lit(folder).alias("folder"), "name", "width", "n_docs", "n_tokens",
                         F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("base"))


def read(manifest: DataFrame) -> DataFrame:
    """One row for each document: doc_id, start, n_tokens and ids.

    ``ids`` are little-endian unsigned 32-bit integers. Files on a mounted disk
    are memory-mapped; other stores are read in ranges.
    """
    def documents(batches):
        for batch in batches:
            for row in batch.to_pylist():
                store, path = _store(row["folder"])
                width = np.dtype(f"<u{row['width']}")
                with store.open_input_file(f"{path}/{row['name']}.index") as file:
                    index = np.frombuffer(file.read(), "<i8").reshape(-1, 2)
                where = f"{path}/{row['name']}.tokens"
                local = isinstance(store, fs.LocalFileSystem)
                with pa.memory_map(where) if local else store.open_input_file(where) as tokens:
                    ends, k = index[:, 1], 0
                    starts = np.append(0, ends[:-1])
                    while k < len(index):
                        last = max(k + 1, int(np.searchsorted(ends, starts[k] + READ_AT_ONCE // width.itemsize, "right")))
                        held = tokens.read_at((ends[last - 1] - starts[k]) * width.itemsize, starts[k] * width.itemsize)
                        ids = np.frombuffer(held, width).astype("<u4")
                        at = np.append(starts[k:last], ends[last - 1]) - starts[k]
                        yield pa.RecordBatch.from_arrays([
                            pa.array(index[k:last, 0]), pa.array(starts[k:last] + row["base"]), pa.array(np.diff(at)),
                            pa.Array.from_buffers(pa.binary(), last - k, [None, pa.py_buffer((at * 4).astype(np.int32)), pa.py_buffer(ids)]),
                        ], ["doc_id", "start", "n_tokens", "ids"])
                        k = last

    # A stated number of tasks, one for each pair of files, is not merged by adaptive execution.
    rows = manifest.repartition(max(1, manifest.count())).mapInArrow(documents, "doc_id long, start long, n_tokens long, ids binary")
    return rows.withColumn("doc_id", F.nullif("doc_id", F.lit(LAST)))
