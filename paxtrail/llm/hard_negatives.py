"""Hard negatives: rows of another label that score close below an anchor's positives.

Vectors become integers, floor(256 x) for each component; a score is their inner
product. Each vector is cut in segments, and of each segment the mean and the
deviation (the length of what the mean leaves) are kept. The product of two segments
lies within the product of their deviations around the product of their means. So a
few numbers bound a pair's score from both sides. Pairs that could still matter
get shorter segments, level by level, and what is left is scored exactly.

An anchor's positives are its best other rows of the same label. The negatives of an anchor and
positive are the best rows of other labels with ``low`` <= 100 score / positive's score <= ``high``;
for a negative score of the positive there are none. Higher scores come first, equal ones by id.
Fewer candidates give fewer rows.

Rows without an id or label, or whose vector is NULL or holds a NULL, NaN or infinite
component, take no part; shorter vectors count as padded with zeros. Rows with the anchor's
own id are no candidates of it. An empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paxtrail.llm.blocks import NO_ID, NO_SCORE, against, factors, finite, integers
from paxtrail.llm.shared import cut

#: Segments of a vector at each level of the filter.
LEVELS = (4, 16, 32)
#: Anchors and rows whose bounds are computed together.
AT_ONCE, STEP = 256, 2_048


def summaries(vectors: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean (times the root of the length) and deviation of each segment of each vector."""
    length = -(-vectors.shape[1] // segments)
    padded = np.zeros((len(vectors), segments, length))
    padded.reshape(len(vectors), -1)[:, :vectors.shape[1]] = vectors
    mean = padded.mean(2)
    return mean * np.sqrt(length), np.sqrt(((padded - mean[:, :, None]) ** 2).sum(2))


class Best:
    """The ``k`` best rows so far of each list; a list takes scores from ``least`` to ``most``."""

    def __init__(self, least: np.ndarray, most: np.ndarray, k: int):
        self.least, self.most, self.k = least, most, k
        self.scores = np.full((len(least), k), NO_SCORE)
        self.ids = np.full((len(least), k), NO_ID)

    def needed(self) -> np.ndarray:
        """The score that a row must reach to enter each list."""
        return np.maximum(self.least, self.scores[:, -1])

    def offer(self, lists: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Put each score where it belongs, if it is among the best."""
        touched, place = np.unique(lists, return_inverse=True)
        owner = np.concatenate([place, np.repeat(np.arange(len(touched)), self.k)])
        scores = np.concatenate([scores, self.scores[touched].ravel()])
        ids = np.concatenate([ids, self.ids[touched].ravel()])
        order = np.lexsort((ids, -scores, owner))
        first = np.searchsorted(owner[order], np.arange(len(touched)))
        chosen = order[first[:, None] + np.arange(self.k)]
        self.scores[touched], self.ids[touched] = scores[chosen], ids[chosen]


def search(asked: pa.Table, held: pa.Table, width: int, k: int, same: bool) -> pa.Table:
    """The best rows of ``held`` for each list of each anchor in ``asked``, of the same label or of others."""
    if not asked.num_rows or not held.num_rows:
        return pa.table({name: pa.array([], pa.int64()) for name in ("anchor_id", "positive_id", "vec_id", "score")})
    q, x = factors(integers(asked["embedding"], width), integers(held["embedding"], width))
    ids, labels, q_ids, q_labels = (np.asarray(t[c]) for t in (held, asked) for c in ("vec_id", "label"))
    bounds = asked["bounds"].to_pylist()  # (positive_id, least, most) of each list of an anchor
    owner = np.repeat(np.arange(len(bounds)), list(map(len, bounds)))
    lists = np.array([b for own in bounds for b in ((b["positive_id"], b["least"], b["most"]) for b in own)], np.int64).reshape(-1, 3)
    best = Best(lists[:, 1], lists[:, 2], k)
    first = np.searchsorted(owner, np.arange(len(bounds)))
    levels = [(summaries(q, s), summaries(x, s)) for s in LEVELS if s < width]
    slack = 1e-9 * np.sqrt(float((q.astype(float) ** 2).sum(1).max(initial=0)) * float((x.astype(float) ** 2).sum(1).max(initial=0))) + 0.5
    most = np.maximum.reduceat(best.most, first)
    for row in range(0, len(x), STEP):
        rows = slice(row, row + STEP)
        for at in range(0, len(q), AT_ONCE):
            own = slice(at, at + AT_ONCE)
            needed = np.minimum.reduceat(best.needed(), first)[own, None] - slack
            open_ = ((q_labels[own, None] == labels[rows]) == same) & (q_ids[own, None] != ids[rows])
            for (mean, apart), (x_mean, x_apart) in levels:
                middle, spread = mean[own] @ x_mean[rows].T, apart[own] @ x_apart[rows].T
                open_ &= (middle + spread >= needed) & (middle - spread <= most[own, None] + slack)
            a, b = np.nonzero(open_)
            if 8 * len(a) > open_.size:  # one product of all is faster than many of some
                scores = (q[own] @ x[rows].T)[a, b].astype(np.int64)
            else:
                scores = np.einsum("nd,nd->n", q[own][a], x[rows][b]).astype(np.int64)
            for turn in range(int(np.bincount(owner).max(initial=0))):  # each anchor's first list, then its second
                has = first[a + at] + turn < np.append(first[1:], len(owner))[a + at]
                number = first[a[has] + at] + turn
                good = (scores[has] >= best.needed()[number]) & (scores[has] <= best.most[number])
                if good.any():
                    best.offer(number[good], scores[has][good], ids[rows][b[has][good]])
    number, rank = np.nonzero(best.ids != NO_ID)
    return pa.table({"anchor_id": q_ids[owner[number]], "positive_id": lists[number, 0],
                     "vec_id": best.ids[number, rank], "score": best.scores[number, rank]})


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    ``low`` and ``high`` are percentages of the positive's score.
    """
    usable = (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite("embedding"))
              .withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
              .select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding", "anchor"))
    n, asked, width = usable.agg(F.count("*"), F.count_if("anchor"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    held, anchors = usable.drop("anchor"), usable.where("anchor").drop("anchor")

    def ranked(lists: DataFrame, k: int, same: bool) -> DataFrame:
        found = against(lists, held, (asked, n), lambda a, h: search(a, h, width, k, same),
                        "anchor_id long, positive_id long, vec_id long, score long")
        order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    def bounds(positive, least, most):
        return F.struct(positive.alias("positive_id"), least.cast("long").alias("least"), most.cast("long").alias("most"))

    anything = F.array(bounds(F.lit(0), F.lit(NO_SCORE), F.lit(-NO_SCORE)))
    chosen = cut(ranked(anchors.withColumn("bounds", anything), positives, True)
                 .select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # the bounds in whole numbers, rounded inwards
    within = bounds(F.col("positive_id"), F.expr(f"(positive_score * {low} + 99) div 100"), F.expr(f"positive_score * {high} div 100"))
    lists = chosen.where("positive_score >= 0").groupBy("anchor_id").agg(F.array_sort(F.collect_list(within)).alias("bounds"))
    found = ranked(anchors.join(lists, anchors["vec_id"] == lists["anchor_id"]).drop("anchor_id"), negatives, False)
    return (found.join(chosen, ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))
