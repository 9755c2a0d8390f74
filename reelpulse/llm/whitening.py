"""Whitening of embeddings: new coordinates without correlation, each with variance 1.

Each task keeps the eigendecomposition of the vectors that it has seen and
updates it with every further one, which changes the scatter matrix by a
centred product of one vector with itself. The tasks' decompositions are joined
by the same updates. Their directions are then refined on all vectors at once
by the Rayleigh-Ritz method, until the leading ones are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.sources.store import materialize

COMPONENTS = 4
# Entries are rounded down to whole steps of 1 / GRID: sums of them are exact, in whatever order they are added.
GRID = 256
# Directions that a decomposition keeps at most, the strongest ones.
BASIS = 128
# Decompositions that one task joins.
FAN_IN = 16
# Directions are refined until what an eigenvector is missed by is this small against the largest eigenvalue.
RESIDUAL, MOST_PASSES = 1e-11, 200
# Eigenvalues below this share of the largest one are rounding errors.
NO_VARIANCE = 1e-12


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots t of 1 + sum(weights / (poles - t)) = 0, each as its nearest pole and the distance from it.

    ``poles`` rise and ``weights`` are positive. One root lies above each pole
    and below the next one. Newton's method seeks all at once; the factor by the
    nearest pole makes the function smooth. A step that leaves the interval known
    to hold the root halves it instead.
    """
    width = np.append(np.diff(poles), weights.sum())
    right = 1 + (1 / (poles - (poles + width / 2)[:, None])) @ weights < 0
    right[-1] = False
    origin = poles[np.arange(len(poles)) + right]
    low, high = np.where(right, -width / 2, 0), np.where(right, 0, width / 2)
    high[-1] = width[-1]
    gaps, t = poles - origin[:, None], (low + high) / 2
    for _ in range(60):
        inverse = 1 / (gaps - t[:, None])
        value = 1 + inverse @ weights
        inverse *= inverse
        low, high = np.where(value < 0, t, low), np.where(value < 0, high, t)
        step = -t * value / (value + t * (inverse @ weights))
        near = np.abs(step) <= 1e-6 * np.abs(t)
        t = np.where(near | (t + step > low) & (t + step < high), t + step, (low + high) / 2)
        if near.all():  # steps shrink so fast that another one would change nothing
            break
    return origin, t


@dataclass
class Spectrum:
    """Number and mean of some vectors, and the eigenvalues (rising) and eigenvectors (columns) of their scatter matrix."""

    n: int
    mean: np.ndarray
    values: np.ndarray = field(default_factory=lambda: np.zeros(0))
    vectors: np.ndarray | None = None

    def update(self, v: np.ndarray) -> None:
        """Add the product of ``v`` with itself to the scatter matrix."""
        norm = float(np.sqrt(v @ v))
        if not norm:
            return
        q = self.vectors if self.vectors is not None else np.zeros((len(v), 0))
        z = q.T @ v
        rest = v - q @ z
        again = q.T @ rest
        z, rest = z + again, rest - q @ again
        d, left = self.values, float(np.sqrt(rest @ rest))
        if left > 1e-10 * norm and q.shape[1] < len(v):  # a new direction, so far without scatter
            q, z, d = np.column_stack([rest / left, q]), np.append(left, z), np.append(0.0, d)
        # Deflation: of equal eigenvalues one takes the whole share in v, and directions without a share stay as they are.
        close = 1e-13 * (d[-1] + norm**2)
        for i in np.flatnonzero(np.diff(d) <= close):
            if length := float(np.hypot(z[i], z[i + 1])):
                c, s = z[i + 1] / length, z[i] / length
                q[:, [i, i + 1]] = q[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
                z[i], z[i + 1] = 0, length
        moved = np.flatnonzero(np.abs(z) > 1e-13 * norm)
        poles = d[moved]
        origin, t = secular_roots(poles, z[moved] ** 2)
        # The share in v for which these roots are exact keeps the new directions at right angles.
        apart = poles[:, None] - origin - t
        others = poles[:, None] - poles + np.eye(len(poles))
        share = np.sqrt(np.abs(np.prod(np.where(np.eye(len(poles), dtype=bool), -apart, apart / others), axis=1)))
        turned = np.copysign(share, z[moved])[:, None] / apart
        turned /= np.sqrt((turned**2).sum(axis=0))
        d, q = d.copy(), q.copy()
        d[moved], q[:, moved] = origin + t, q[:, moved] @ turned
        order = np.argsort(d, kind="stable")[-BASIS:]
        self.values, self.vectors = d[order], q[:, order]

    def add(self, x: np.ndarray) -> None:
        """Take in one more vector."""
        off = x - self.mean
        self.update(off * np.sqrt(self.n / (self.n + 1)))
        self.n += 1
        self.mean = self.mean + off / self.n

    def join(self, other: Spectrum) -> None:
        """Take in all vectors of another spectrum."""
        for value, v in zip(other.values, other.vectors.T if other.vectors is not None else [], strict=True):
            self.update(v * np.sqrt(max(value, 0.0)))
        n, off = self.n + other.n, other.mean - self.mean
        self.update(off * np.sqrt(self.n * other.n / n))
        self.mean, self.n = self.mean + off * (other.n / n), n

    def row(self, part: int) -> pa.RecordBatch:
        vectors = self.vectors if self.vectors is not None else np.zeros((len(self.mean), 0))
        cells = [pa.array([part], pa.int64()), pa.array([self.n], pa.int64()), *(pa.array([np.ascontiguousarray(a).tobytes()], pa.binary()) for a in (self.mean, self.values, vectors))]
        return pa.record_batch(cells, names=["part", "n", "mean", "eigenvalues", "vectors"])

    @staticmethod
    def of(row: dict) -> Spectrum:
        mean, values = np.frombuffer(row["mean"]), np.frombuffer(row["eigenvalues"])
        return Spectrum(row["n"], mean, values, np.frombuffer(row["vectors"]).reshape(len(mean), len(values)))


SPECTRUM = "part long, n long, mean binary, eigenvalues binary, vectors binary"


@dataclass
class Whitening:
    """``n`` different vectors with sums ``sums``; variances and directions (columns) of their components, and their whole variance."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        return x - np.array(self.sums, float) / self.n

    def whitened(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ self.directions / np.sqrt(self.variances)

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum over dimensions of (n x - sum)²; null if it has more than 63 bits."""
        largest = self.n * max(int(x.max(initial=0)), -int(x.min(initial=0))) + max(map(abs, self.sums), default=0)
        exact = x if len(self.sums) * largest**2 < 2**63 else x.astype(object)
        found = ((self.n * exact - np.array(self.sums, exact.dtype)) ** 2).sum(axis=1).tolist()
        return [v if v < 2**63 else None for v in found]


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of equally long arrays as rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def on_grid(embeddings: DataFrame, grid: int = GRID) -> DataFrame:
    """vec_id and x (entries in steps of 1 / ``grid``, as long) of each row whose vector has finite entries only."""
    finite = F.forall("embedding", lambda c: F.coalesce(~F.isnan(c.cast("double")) & (F.abs(c.cast("double")) < float("inf")), F.lit(False)))
    x = F.transform("embedding", lambda c: F.floor(c.cast("double") * grid))
    return embeddings.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0)).where(finite).select("vec_id", x.alias("x"))


def sums_over(vectors: DataFrame, cells: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> list:
    """``cells`` of the vectors of each batch, added up over all batches and tasks, number by number."""
    whole = pa.int64() if kind == "long" else pa.float64()

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sum(cells(matrix(b.column(0), width)) for b in batches if b.num_rows)
        if np.ndim(found):
            yield pa.record_batch([pa.array(np.arange(len(found))), pa.array(found, whole)], names=["at", "v"])

    total = F.sum(F.col("v").cast("decimal(38,0)") if kind == "long" else F.col("v"))
    rows = vectors.select("x").mapInArrow(add, f"at long, v {kind}").groupBy("at").agg(total.alias("v")).orderBy("at").collect()
    return [r.v for r in rows]


def joined_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The strongest directions of all vectors, from the spectra of the tasks that hold them."""

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum = None
        for b in batches:
            for x in matrix(b.column(0), width).astype(float):
                if spectrum is None:
                    spectrum = Spectrum(1, x)
                else:
                    spectrum.add(x)
        if spectrum is not None:
            yield spectrum.row(TaskContext.get().partitionId())

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, part = None, None
        for b in batches:
            for row in b.to_pylist():
                if spectrum is not None and row["part"] == part:
                    spectrum.join(Spectrum.of(row))
                    continue
                if spectrum is not None:
                    yield spectrum.row(part)
                spectrum, part = Spectrum.of(row), row["part"]
        if spectrum is not None:
            yield spectrum.row(part)

    spectra = materialize(vectors.select("x").mapInArrow(own, SPECTRUM))
    while spectra.count() > 1:
        group = F.floor(F.col("part") / FAN_IN).alias("part")
        grouped = spectra.select(group, "n", "mean", "eigenvalues", "vectors").repartition("part").sortWithinPartitions("part")
        spectra = materialize(grouped.mapInArrow(join, SPECTRUM))
    return Spectrum.of(spectra.first().asDict())


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """The whitening of the different vectors among ``vectors`` (x, equally long arrays of long); None if there are none.

    Components without variance are left out, so there may be fewer than ``components``.
    """
    different = materialize(vectors.select("x").distinct())
    first = different.agg(F.count("*").alias("n"), F.max(F.size("x")).alias("width")).first()
    if not first.n:
        return None
    n, width = first.n, first.width
    sums = [int(v) for v in sums_over(different, lambda x: x.sum(axis=0), width, "long")]
    q = np.linalg.qr(joined_spectrum(different, width).vectors if n > 1 else np.zeros((width, 0)))[0][:, ::-1]
    found = Whitening(n, sums, np.zeros(0), np.zeros((width, 0)), 0.0)
    for _ in range(MOST_PASSES if q.shape[1] else 0):

        def products(x: np.ndarray, q: np.ndarray = q) -> np.ndarray:
            off = found.centred(x)
            return np.append(off.T @ (off @ q), (off**2).sum())

        *cells, total = sums_over(different, products, width, "double")
        image = np.array(cells).reshape(width, -1) / n
        values, turn = np.linalg.eigh(q.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        kept = min(components, int((values > NO_VARIANCE * values[0]).sum()))
        missed = np.abs(image @ turn[:, :kept] - q @ turn[:, :kept] * values[:kept]).max(initial=0)
        found.variances, found.directions, found.total = values[:kept], q @ turn[:, :kept], total / n
        if missed <= RESIDUAL * values[0]:
            break
        q = np.linalg.qr(image)[0]
    return found


def whiten(embeddings: DataFrame, components: int = COMPONENTS, grid: int = GRID) -> DataFrame:
    """vec_id, n, deviation, whitened (one number for each component), explained (their shares of the variance) and identity_error.

    ``embeddings`` has vec_id and embedding; other columns are ignored. Rows whose
    vector is null, empty or holds a null or non-finite entry are left out, and so
    are those of another length than most vectors have (the longer of equally
    frequent lengths counts). Repeated vectors count once for the components and
    each row gets its result. deviation is the sum over dimensions of (n x - sum of
    all x)² for the ``n`` different vectors x in whole steps of the grid, null
    beyond 63 bits. identity_error is the largest entry by which the covariance of
    the whitened vectors misses the identity. Components without variance are left
    out: of a single different vector nothing remains but empty arrays. An empty
    table gives no rows.
    """
    rows = on_grid(embeddings, grid)
    kind = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>"
    widest = rows.groupBy(F.size("x").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    rows = rows.where(F.size("x") == (widest.width if widest else 0))
    found = fit(rows, components)
    if found is None:
        return embeddings.sparkSession.createDataFrame([], f"{kind}, identity_error double")
    width, explained = len(found.sums), (found.variances / found.total if found.total else found.variances).tolist()

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = matrix(b.column(1), width)
            columns = [b.column(0), pa.array([found.n] * len(x), pa.int64()), pa.array(found.deviations(x), pa.int64()),
                       pa.array(list(found.whitened(x)), pa.list_(pa.float64())), pa.array([explained] * len(x), pa.list_(pa.float64()))]
            yield pa.record_batch(columns, names=["vec_id", "n", "deviation", "whitened", "explained"])

    once = rows.select(F.lit(0).cast("long").alias("vec_id"), "x").distinct().mapInArrow(apply, kind)
    pairs = [(i, j) for i in range(len(explained)) for j in range(i + 1)]
    misses = [F.abs(F.covar_pop(F.col("whitened")[i], F.col("whitened")[j]) - int(i == j)) for i, j in pairs]
    error = float(max(once.agg(*misses).first())) if pairs else 0.0
    return rows.select(F.col("vec_id").cast("long"), "x").mapInArrow(apply, kind).withColumn("identity_error", F.lit(error))
