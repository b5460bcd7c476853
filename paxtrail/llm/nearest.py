"""Exact search for the highest inner products, with a table of pivots.

Vectors become integers, floor(256 x) for each component. For vectors q and x,
2 q.x = |q|^2 + |x|^2 - d(q, x)^2, and the triangle inequality bounds the
distance d from below by the largest difference of their distances to any
pivot. Each task tables its vectors' distances to the pivots, takes candidates
in the order of the bound that follows for q.x, and stops for a query when no
bound reaches its k-th best score. Nothing is approximate.

Queries are broadcast in blocks of about ``BLOCK`` vectors; all other vectors
stay where they are read. Vectors without an id, that are NULL or that have a NULL,
NaN or infinite component take no part, shorter vectors count as padded with zeros,
and rows with the query's own id are no candidates of it. Fewer than ``k`` candidates
give fewer rows; equal scores go by the smaller id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 16384
PIVOTS = 32
#: Candidates and queries that are bounded together, and candidates scored at a time.
ROWS, AT_ONCE, STEP = 2048, 128, 128
NO_SCORE, NO_ID = -np.iinfo(np.int64).max, np.iinfo(np.int64).max


def integers(vectors: pa.Array, width: int) -> np.ndarray:
    """Rows of floor(256 x), padded to ``width``."""
    out = np.zeros((len(vectors), width), np.int64)
    lengths = np.diff(np.asarray(vectors.offsets))
    values = np.floor(256.0 * np.asarray(vectors.flatten().cast(pa.float64()))).astype(np.int64)
    out[np.arange(width) < lengths[:, None]] = values
    return out


def _distances(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2 * (x @ y.T), 0))


def spread_out(sample: np.ndarray, n: int) -> np.ndarray:
    """``n`` vectors of ``sample``, each as far as can be from those before."""
    chosen = [0]
    nearest = _distances(sample, sample[:1])[:, 0]
    while len(chosen) < min(n, len(sample)):
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, _distances(sample, sample[chosen[-1:]])[:, 0])
    return sample[chosen]


class Best:
    """The ``k`` best candidates so far of each query."""

    def __init__(self, queries: np.ndarray, ids: np.ndarray, pivots: np.ndarray, k: int):
        self.queries, self.ids, self.k = queries, ids, k
        self.pivots = pivots
        self.to_pivots = _distances(queries.astype(float), pivots)
        self.norms = (queries.astype(float) ** 2).sum(1)
        self.scores = np.full((len(ids), k), NO_SCORE)
        self.found = np.full((len(ids), k), NO_ID)

    def offer(self, vectors: np.ndarray, ids: np.ndarray) -> None:
        table = _distances(vectors.astype(float), self.pivots)
        norms = (vectors.astype(float) ** 2).sum(1)
        for first in range(0, len(self.ids), AT_ONCE):
            q = slice(first, first + AT_ONCE)
            apart = np.zeros((len(self.ids[q]), len(ids)))
            for own, other in zip(self.to_pivots[q].T, table.T):
                np.maximum(apart, np.abs(own[:, None] - other), out=apart)
            total = self.norms[q, None] + norms
            bounds = (total - apart ** 2) / 2 + 1e-9 * total + 1  # above any rounding
            order = np.argsort(-bounds, axis=1)
            active = np.arange(first, first + len(order))
            for at in range(0, len(ids), STEP):
                near = order[:, at:at + STEP]
                open_ = np.take_along_axis(bounds, near[:, :1], 1)[:, 0] >= self.scores[active, -1]
                if not open_.any():
                    break
                active, order, bounds, near = active[open_], order[open_], bounds[open_], near[open_]
                scores = np.einsum("qnd,qd->qn", vectors[near], self.queries[active])
                self._keep(active, scores, ids[near])

    def _keep(self, active: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        own = ids == self.ids[active, None]
        scores = np.hstack([self.scores[active], np.where(own, NO_SCORE, scores)])
        ids = np.hstack([self.found[active], np.where(own, NO_ID, ids)])
        best = np.lexsort((ids, -scores), axis=1)[:, :self.k]
        self.scores[active] = np.take_along_axis(scores, best, 1)
        self.found[active] = np.take_along_axis(ids, best, 1)


def highest(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query, its ``k`` best other vectors: query_id, rank, vec_id, score."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    asked = usable.where(is_query)
    sizes = usable.agg(F.coalesce(F.max(F.size("embedding")), F.lit(0)), F.count(F.when(is_query, 1))).first()
    width, blocks = sizes[0], max(1, -(-sizes[1] // BLOCK))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(8 * PIVOTS).toArrow()
    pivots = spread_out(integers(sample["embedding"].combine_chunks(), width).astype(float), PIVOTS) if len(sample) else np.zeros((0, width))
    context = vectors.sparkSession.sparkContext

    def against(block: int) -> DataFrame:
        rows = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow()
        shared = context.broadcast((integers(rows["embedding"].combine_chunks(), width), np.asarray(rows["vec_id"]), pivots))

        def search(batches):
            best = Best(*shared.value, k)
            for batch in batches:
                for first in range(0, batch.num_rows, ROWS):
                    part = batch.slice(first, ROWS)
                    best.offer(integers(part.column("embedding"), width), np.asarray(part.column("vec_id")))
            q, r = np.nonzero(best.found != NO_ID)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (best.ids[q], best.found[q, r], best.scores[q, r])], ["query_id", "vec_id", "score"])

        return usable.mapInArrow(search, "query_id long, vec_id long, score long")

    found = against(0)
    for block in range(1, blocks):
        found = found.unionAll(against(block))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
