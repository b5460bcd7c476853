"""Whitening: vectors on their principal components, each with variance 1.

Vectors become integers, floor(scale x) + shift for each component. Every task
keeps the eigenvalues and eigenvectors of the scatter of the rows it has seen.
A new row changes the scatter by one centred rank-one term, whose eigenvalues are
the roots of a secular equation between the old ones; directions that the row does
not touch, and all but one of those that share an eigenvalue, stay (deflation). Two
tasks' spectra merge the same way, one rank-one term for each eigenvector and one for
their means. A last pass over all rows (Rayleigh-Ritz) projects them on these
directions and rotates these until the covariance there is diagonal, so the result
is as precise as the numbers themselves, whatever error the updates gathered.

The fit counts equal vectors once; every row with a usable vector is whitened.
Vectors that are NULL, empty or hold a NULL, NaN or infinite component take no part,
shorter vectors count as padded with zeros, and components beyond 2^31 count as that.
Directions without variance have no component, so a table with one distinct vector, or none, gives no rows. Rows
without an id and repeated ids are rows of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paxtrail.llm.shared import cut

#: Components with less of the largest one's variance count as none.
NO_VARIANCE = 1e-11
#: Tasks' results merge in so many groups, then into one.
GROUPS = 48
_EPSILON = np.finfo(float).eps


class Model(NamedTuple):
    """What ``fit`` learned: n rows with sums ``total``, unit ``axes`` (columns) and their ``variance``."""
    n: int
    total: np.ndarray
    axes: np.ndarray
    variance: np.ndarray
    whole: float
    identity_error: float


def secular_roots(values: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of diag(values) + z z', and their distances from ``values``, a row for each.

    ``values`` rise strictly and ``weights`` are the squares of z, none zero. Each
    root lies above its own value and below the next. It is counted from the nearer of
    the two, so that small distances keep all their digits.
    """
    size = len(values)
    above = np.append(values[1:], values[-1] + weights.sum())
    gap, each = above - values, np.arange(size)
    middle = 1 + (weights / (values - (values + gap / 2)[:, None])).sum(1)
    upper = (middle < 0) & (each < size - 1)  # the root is in the upper half: count from there
    origin = np.where(upper, above, values)
    far = values - origin[:, None]
    low, high = np.where(upper, -gap / 2, 0), np.where(upper, 0, np.where(each < size - 1, gap / 2, gap))
    root, lower = (low + high) / 2, np.tri(size, dtype=bool)
    for _ in range(60):
        apart = far - root[:, None]
        terms = weights / apart
        slopes = terms / apart
        value = 1 + terms.sum(1)
        if (np.abs(value) <= 8 * _EPSILON * (1 + np.abs(terms).sum(1) + np.abs(root) * slopes.sum(1))).all():
            break
        low, high = np.where(value < 0, root, low), np.where(value < 0, high, root)
        # keep both neighbouring poles, fit the rest of the equation by a constant, solve that
        before, after = (slopes * lower).sum(1), (slopes * ~lower).sum(1)
        one, other = values - origin - root, above - origin - root
        c = value - one * before - other * after
        a = (one + other) * value - one * other * (before + after)
        b = one * other * value
        under = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        with np.errstate(all="ignore"):
            new = root + np.where(a <= 0, (a - under) / (2 * c), 2 * b / (a + under))
        root = np.where((new >= low) & (new <= high), new, (low + high) / 2)
    return origin + root, far - root[:, None]


class Spectrum:
    """Rows seen so far: their number, sums, and the eigenvectors of their scatter."""

    def __init__(self, width: int):
        self.n, self.total = 0, np.zeros(width, np.int64)
        self.values, self.axes = np.zeros(width), np.eye(width)

    def raise_by(self, row: np.ndarray) -> None:
        """Add row row' to the scatter."""
        z = row @ self.axes
        share = np.linalg.norm(z)
        least = 8 * _EPSILON * (self.values[-1] + share ** 2)
        close = np.flatnonzero(np.diff(self.values) <= least)
        for run in np.split(close, np.flatnonzero(np.diff(close) > 1) + 1) if len(close) else ():
            # among equal eigenvalues, mirror the axes so that the last takes all of the row's share
            span = slice(run[0], run[-1] + 2)
            normal = z[span].copy()
            length = np.copysign(np.linalg.norm(normal), normal[-1])
            if length:
                normal[-1] += length
                self.axes[:, span] -= np.outer(self.axes[:, span] @ normal, 2 / (normal @ normal) * normal)
                z[span] = 0
                z[run[-1] + 1] = -length
        touched = np.flatnonzero(np.abs(z) * share > least)
        if not len(touched):
            return
        old = self.values[touched]
        roots, apart = secular_roots(old, z[touched] ** 2)
        # the weights for which these roots are exact give orthogonal eigenvectors
        others = old[:, None] - old
        np.fill_diagonal(others, 1)
        turned = np.copysign(np.sqrt(np.abs((apart / others).prod(0))), z[touched]) / apart
        turned /= np.linalg.norm(turned, axis=1)[:, None]
        self.values[touched] = roots
        self.axes[:, touched] = self.axes[:, touched] @ turned.T
        order = np.argsort(self.values, kind="stable")
        self.values, self.axes = self.values[order], self.axes[:, order]

    def add(self, row: np.ndarray) -> None:
        """Take in one row of integers."""
        if self.n:
            self.raise_by((self.n * row - self.total) / np.sqrt(self.n * (self.n + 1.0)))
        self.n += 1
        self.total = self.total + row

    def join(self, other: Spectrum) -> None:
        """Take in all rows of another spectrum."""
        if self.n and other.n:
            apart = self.total / self.n - other.total / other.n
            self.raise_by(apart * np.sqrt(self.n * other.n / (self.n + other.n)))
        for value, axis in zip(other.values, other.axes.T):
            if value > 0:
                self.raise_by(np.sqrt(value) * axis)
        self.n, self.total = self.n + other.n, self.total + other.total

    def packed(self) -> bytes:
        return np.concatenate([[self.n], self.total]).tobytes() + np.concatenate([self.values, self.axes.ravel()]).tobytes()

    @classmethod
    def unpacked(cls, data: bytes, width: int) -> Spectrum:
        out, at = cls(width), 8 * (width + 1)
        whole = np.frombuffer(data[:at], np.int64)
        rest = np.frombuffer(data[at:])
        out.n, out.total = int(whole[0]), whole[1:]
        out.values, out.axes = rest[:width].copy(), rest[width:].reshape(width, width).copy()
        return out


def _rows(column: pa.Array, width: int) -> np.ndarray:
    return np.asarray(column.flatten()).reshape(-1, width)


def _over_all(rows: DataFrame, width: int, start: Callable[[], object], take: Callable[[object, np.ndarray], object],
              pack: Callable[[object], bytes], merge: Callable[[list[bytes]], bytes]) -> bytes | None:
    """One result for all rows: each task's own, merged in ``GROUPS`` groups and then into one."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, seen = start(), False
        for batch in batches:
            if batch.num_rows:
                state, seen = take(state, _rows(batch.column("x"), width)), True
        if seen:
            yield pa.RecordBatch.from_pydict({"part": [TaskContext.get().partitionId()], "state": [pack(state)]})

    def join(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        return pa.table({"part": [key[0].as_py()], "state": [merge(sorted(table["state"].to_pylist()))]})

    found = rows.select("x").mapInArrow(each, "part long, state binary")
    for groups in (GROUPS, 1):
        found = found.withColumn("part", F.pmod("part", F.lit(groups))).groupBy("part").applyInArrow(join, "part long, state binary")
    row = found.first()
    return bytes(row["state"]) if row else None


def _sum(states: list[bytes]) -> bytes:
    return np.sum([np.frombuffer(s) for s in states], axis=0).tobytes()


def integers(vectors: DataFrame, scale: int, shift: int) -> tuple[DataFrame, int]:
    """vec_id and ``x``, the integers of each usable vector, all of the returned width."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    usable = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    most = float(1 << 31)

    def whole(c):
        return F.floor(F.greatest(F.lit(-most), F.least(F.lit(most), c.cast("double"))) * scale).cast("long") + shift

    padding = F.array_repeat(F.lit(shift).cast("long"), F.lit(width) - F.size("embedding"))
    return usable.select("vec_id", F.concat(F.transform("embedding", whole), padding).alias("x")), width


def fit(rows: DataFrame, width: int, components: int) -> Model | None:
    """The leading principal components of the distinct ``x`` of ``rows``; None without variance."""
    distinct = cut(rows.select("x").distinct())

    def take(state: Spectrum, x: np.ndarray) -> Spectrum:
        for row in x:
            state.add(row)
        return state

    def join(states: list[bytes]) -> bytes:
        first, *others = (Spectrum.unpacked(s, width) for s in states)
        for other in others:
            first.join(other)
        return first.packed()

    found = _over_all(distinct, width, lambda: Spectrum(width), take, Spectrum.packed, join)
    if found is None:
        return None
    spectrum = Spectrum.unpacked(found, width)
    n, total, basis = spectrum.n, spectrum.total, spectrum.axes

    def covariance(axes: np.ndarray) -> np.ndarray:
        size = axes.shape[1]

        def square(state: np.ndarray, x: np.ndarray) -> np.ndarray:
            y = (n * x - total) / n @ axes
            return state + y.T @ y / n
        data = _over_all(distinct, width, lambda: np.zeros((size, size)), square, np.ndarray.tobytes, _sum)
        return np.frombuffer(data).reshape(size, size)

    within = covariance(basis)
    variance, turn = np.linalg.eigh((within + within.T) / 2)
    variance, axes = variance[::-1], basis @ turn[:, ::-1]
    kept = min(components, int((variance > NO_VARIANCE * max(variance[0], 0)).sum()))
    if not kept:
        return None
    variance, axes, whole = variance[:kept], axes[:, :kept], float(np.trace(within))
    axes = axes * np.sign(axes[np.abs(axes).argmax(0), np.arange(kept)])  # reruns agree on the signs
    error = float(np.abs(covariance(axes / np.sqrt(variance)) - np.eye(kept)).max())
    return Model(n, total, axes, variance, whole, error)


def whiten(vectors: DataFrame, components: int = 16, scale: int = 64, shift: int = 1_000_000) -> DataFrame:
    """vec_id, n, deviation, ``whitened`` and ``explained`` (a value for each component) and identity_error.

    ``deviation`` is the exact sum over dimensions of (n x - total)^2, ``explained``
    a component's share of the whole variance, and ``identity_error`` how far the
    covariance of the whitened rows is from the identity at most.
    """
    rows, width = integers(vectors, scale, shift)
    model = fit(rows, width, components)
    kind = dict(vectors.dtypes)["vec_id"]
    schema = f"vec_id {kind}, n long, deviation decimal(38, 0), whitened array<double>, explained array<double>, identity_error double"
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)
    n, total = model.n, model.total
    onto = model.axes / np.sqrt(model.variance)
    explained = (model.variance / model.whole).tolist()

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = n * _rows(batch.column("x"), width) - total
            small = width * float(np.abs(apart).max(initial=0)) ** 2 < 2 ** 62
            squares = (apart if small else apart.astype(object)) ** 2
            size = batch.num_rows
            white = (apart / n @ onto).ravel()
            yield pa.RecordBatch.from_arrays([
                batch.column("vec_id"), pa.array([n] * size, pa.int64()),
                pa.array([Decimal(int(s)) for s in squares.sum(1)], pa.decimal128(38, 0)),
                pa.ListArray.from_arrays(np.arange(size + 1, dtype=np.int32) * onto.shape[1], white),
                pa.array([explained] * size, pa.list_(pa.float64())), pa.array([model.identity_error] * size),
            ], ["vec_id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema)
