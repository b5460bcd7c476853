"""Asked vectors against held vectors, block by block, all on the executors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows of a block of asked and of held vectors.
ASKED, HELD = 16_384, 8_192
NO_SCORE, NO_ID = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def finite(vector: str) -> Column:
    """Whether all components of ``vector`` are numbers; not so for NULL."""
    return F.col(vector).isNotNull() & F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))


def integers(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Rows of floor(256 x), padded with zeros to ``width``."""
    out = np.zeros((len(vectors), width), np.int64)
    if len(vectors):
        column = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
        held = np.arange(width) < np.diff(np.asarray(column.offsets))[:, None]
        out[held] = np.floor(256.0 * np.asarray(column.flatten().cast(pa.float64()))).astype(np.int64)
    return out


def factors(one: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Both sets of integers as floats, if their products stay exact in these."""
    most = max(np.abs(one).max(initial=0), np.abs(other).max(initial=0))
    kind = float if float(most) ** 2 * one.shape[1] < 2 ** 53 else np.int64
    return one.astype(kind), other.astype(kind)


def against(asked: DataFrame, held: DataFrame, sizes: tuple[int, int],
            search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``search`` of every block of ``asked`` in every block of ``held``.

    ``sizes`` are the numbers of rows of both. Rows are dealt to blocks in turn, so
    no id or group of copies fills one; each block of one side is sent once
    for each block of the other.
    """
    across, down = (max(1, -(-n // size)) for n, size in zip(sizes, (ASKED, HELD)))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        row = F.monotonically_increasing_id()
        # both sides may stem from one table: name their columns anew, so that Spark tells them apart
        return (df.select([F.col(c).alias(c) for c in df.columns]).withColumn(own, F.pmod(row + F.shiftright(row, 33), F.lit(blocks)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)))))

    keys, tasks = ["across", "down"], 3 * across * down  # more than cells, as hashing deals these unevenly
    one = dealt(asked, "across", across, "down", down).repartition(tasks, *keys).groupBy(*keys)
    other = dealt(held, "down", down, "across", across).repartition(tasks, *keys).groupBy(*keys)
    return one.cogroup(other).applyInArrow(lambda a, h: search(a.drop_columns(keys), h.drop_columns(keys)), schema)
