"""Helpers that several corpus operators share.

``cut`` stores an intermediate table where every executor can read it again, so
a lost executor costs a read, not a recomputation. ``word_hashes`` and
``joined`` turn batches of texts into numpy arrays without a Python step per
word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paxtrail.sources.tables import new_scratch_path


def cut(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back."""
    path = new_scratch_path(df.sparkSession, "corpus")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def joined(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts of an Arrow column end to end, and where each begins.

    The second array has one entry more than there are texts. NULL is empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data else np.zeros(0, np.uint8)
    return held, at - at[0]


def pieces(batch: pa.RecordBatch, column: str, limit: int):
    """Slices of ``batch`` with about ``limit`` bytes of ``column`` each, one row at least."""
    sizes = batch.column(column).cast(pa.large_binary())
    _, at = joined(sizes)
    first = 0
    while first < batch.num_rows:
        last = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield batch.slice(first, last - first)
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit integers evenly (the finaliser of a public hash family)."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_PART_OF_WORD = np.zeros(256, bool)
_PART_OF_WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_CODES = mix(_LOWER + np.uint64(1))
#: Odd powers that weigh a byte by its place in its word; longer words reuse them.
_POWERS = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64), dtype=np.uint64)


def word_hashes(data: np.ndarray, starts: np.ndarray, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of joined texts; ASCII letters count as lower case.

    ``kept`` says which byte values belong to words: by default letters, digits
    and all of UTF-8 beyond ASCII. Returns the hashes in text order and, for each text
    and one past the last, the index of its first word. No word spans two texts.
    """
    kept = _PART_OF_WORD if kept is None else kept
    inside = np.zeros(len(data) + 1, bool)
    np.take(kept, data, out=inside[:-1])
    begins = inside[:-1].copy()
    begins[1:] &= ~inside[:-2]
    borders = starts[:-1][starts[:-1] < len(data)]
    begins[borders] = inside[borders]
    first = np.flatnonzero(begins)
    if not len(first):
        return np.zeros(0, np.uint64), np.zeros(len(starts), np.int64)
    place = np.arange(len(data)) - np.repeat(np.append(0, first), np.diff(np.concatenate([[0], first, [len(data)]])))
    codes = _CODES[data]
    codes *= _POWERS[place & 63]
    codes[~inside[:-1]] = 0
    return mix(np.add.reduceat(codes, first)), np.searchsorted(first, starts)
