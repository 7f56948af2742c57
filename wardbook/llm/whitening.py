"""Whiten vectors: rotate them onto their principal components and scale each to variance 1.

The components come from an incremental eigendecomposition.  Each task keeps the
spectrum of the rows it has seen and updates it by one centred row at a time: with the
eigenvectors known, a new row changes the scatter by a rank-one matrix, whose effect on
the eigenvalues is given by a secular equation.  Spectra of different tasks are
combined in the same way, one eigenvector at a time.  A last pass over all rows
(Rayleigh-Ritz) measures the covariance within the basis found and removes
the rounding errors gathered on the way.

Vectors are whole numbers (see :mod:`wardbook.llm.fixed_point`), so counts, sums and deviations are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardbook.session import work_root

EPS = np.finfo(np.float64).eps
MERGED_AT_ONCE = 16  # spectra that one task combines
ROWS_AT_ONCE = 1000


def _secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Solve 1 + sum(weights / (poles - x)) = 0 between all poles at once.

    ``poles`` ascend and ``weights`` are positive, so one root follows each pole.  Returns the
    matrix ``poles[j] - root[i]``, which keeps its accuracy when a root almost meets a pole.
    """
    k = len(poles)
    end = np.append(poles[1:], poles[-1] + weights.sum())
    middle = (end - poles) / 2
    own = np.arange(k)
    left = own[:, None] >= own[None, :]
    at_middle = 1 + (weights / (poles - poles[:, None] - middle[:, None])).sum(axis=1)
    near_end = at_middle < 0
    near_end[-1] = False
    origin = np.where(near_end, end, poles)
    apart = poles - origin[:, None]
    # The root lies at origin + x, and between low and high.
    low = np.where(near_end, -middle, 0.0)
    high = np.where(near_end, 0.0, middle)
    if at_middle[-1] < 0:
        low[-1], high[-1] = middle[-1], end[-1] - poles[-1]
    x = (low + high) / 2
    ahead = end - origin
    least = np.where(near_end, -1, 1) * EPS * EPS * (end - poles)  # a root never quite meets a pole
    for _ in range(60):
        gaps = apart - x[:, None]
        terms = weights / gaps
        slopes = terms / gaps
        value = 1 + terms.sum(axis=1)
        if (np.abs(value) <= 8 * EPS * k * (1 + np.abs(terms).sum(axis=1))).all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        # Replace the sum by two poles that agree with it at x, and go to their root.
        before = np.where(left, slopes, 0).sum(axis=1)
        after = slopes.sum(axis=1) - before
        here, there = gaps[own, own], ahead - x
        c = value - here * before - there * after
        a = (here + there) * value - here * there * (before + after)
        b = here * there * value
        root = np.sqrt(np.maximum(a * a - 4 * b * c, 0))
        step = np.where(a <= 0, (a - root) / np.where(c == 0, 1, 2 * c), 2 * b / np.where(a + root == 0, 1, a + root))
        x = np.where((x + step >= low) & (x + step <= high), x + step, (low + high) / 2)
        x = np.where(np.abs(x) < np.abs(least), least, x)
    return apart - x[:, None]


def add_rank_one(values: np.ndarray, vectors: np.ndarray, row: np.ndarray, weight: float) -> tuple[np.ndarray, np.ndarray]:
    """The spectrum of ``vectors diag(values) vectors' + weight row row'``; ``values`` ascend."""
    z = vectors.T @ row
    tiny = 8 * EPS * max(values[-1], weight * (z @ z))
    if weight * (z @ z) <= tiny:
        return values, vectors
    # Deflation: of equal eigenvalues, turn the eigenvectors so that only the last one meets the row ...
    first = np.flatnonzero(np.diff(values, prepend=-np.inf) > tiny)
    ends = np.append(first[1:], len(values))
    several = ends - first > 1
    for a, b in zip(first[several], ends[several], strict=True):
        length = np.sqrt(z[a:b] @ z[a:b])
        if length > 0:
            mirror = z[a:b].copy()
            mirror[-1] += length if mirror[-1] >= 0 else -length
            mirror /= np.sqrt(mirror @ mirror)
            vectors = vectors.copy()
            vectors[:, a:b] -= 2 * np.outer(vectors[:, a:b] @ mirror, mirror)
            z[b - 1] = -length if z[b - 1] >= 0 else length
            z[a : b - 1] = 0
    # ... and leave every eigenvector that does not meet it as it is.
    moved = weight * np.abs(z) * np.sqrt(z @ z) > tiny
    if not moved.any():
        return values, vectors
    poles = values[moved]
    gaps = _secular_roots(poles, weight * z[moved] ** 2)
    # Weights for which these roots are exact keep the eigenvectors at right angles.
    between = np.abs(poles[None, :] - poles[:, None])
    np.fill_diagonal(between, 1)
    exact = np.sqrt(np.prod(np.abs(gaps) / between, axis=0)) * np.sign(z[moved])
    turned = exact / gaps
    turned /= np.sqrt((turned * turned).sum(axis=1, keepdims=True))
    new_values, new_vectors = values.copy(), vectors.copy()
    new_values[moved] = poles - np.diagonal(gaps)
    new_vectors[:, moved] = vectors[:, moved] @ turned.T
    order = np.argsort(new_values, kind="stable")
    return new_values[order], new_vectors[:, order]


@dataclass
class Spectrum:
    """Number and sum of some rows, and the eigenvalues and eigenvectors of their scatter about the mean."""

    n: int
    sums: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    def add(self, row: np.ndarray) -> None:
        if self.n:
            gap = centred(row, self.n, self.sums)
            self.values, self.vectors = add_rank_one(self.values, self.vectors, gap, self.n / (self.n + 1))
        self.n, self.sums = self.n + 1, self.sums + row

    def merge(self, other: Spectrum) -> None:
        gap = centred(np.zeros_like(self.sums), self.n, self.sums) - centred(np.zeros_like(self.sums), other.n, other.sums)
        self.values, self.vectors = add_rank_one(self.values, self.vectors, gap, self.n * other.n / (self.n + other.n))
        for value, vector in zip(other.values, other.vectors.T, strict=True):
            if value > 0:
                self.values, self.vectors = add_rank_one(self.values, self.vectors, vector, value)
        self.n, self.sums = self.n + other.n, self.sums + other.sums

    def as_row(self, slot: int) -> pa.RecordBatch:
        columns = [[slot], [self.n], [self.sums], [self.values], [self.vectors.ravel()]]
        return pa.RecordBatch.from_pydict(dict(zip(("slot", "n", "sums", "eigenvalues", "eigenvectors"), columns, strict=True)))


SPECTRUM = "slot bigint, n bigint, sums array<bigint>, eigenvalues array<double>, eigenvectors array<double>"


def centred(rows: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Whole-number ``rows`` minus the mean, without the rounding that a large common part would cause."""
    whole, rest = np.divmod(sums, n)
    return (rows - whole) - rest / n


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for at in range(0, len(batch), ROWS_AT_ONCE):
            vectors = batch.column(0).slice(at, ROWS_AT_ONCE)
            yield vectors.flatten().to_numpy().reshape(len(vectors), -1)


def _spectrum_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found = None
    for rows in _matrices(batches):
        width = rows.shape[1]
        found = found or Spectrum(0, np.zeros(width, np.int64), np.zeros(width), np.eye(width))
        for row in rows:
            found.add(row)
    if found:
        yield found.as_row(TaskContext.get().partitionId())


def _merged(spectra: pa.Table) -> pa.Table:
    found = None
    for row in sorted(spectra.to_pylist(), key=lambda row: row["slot"]):
        values = np.array(row["eigenvalues"])
        one = Spectrum(row["n"], np.array(row["sums"], np.int64), values, np.array(row["eigenvectors"]).reshape(len(values), -1))
        if found:
            found.merge(one)
        else:
            found, slot = one, row["slot"]
    return pa.Table.from_batches([found.as_row(slot // MERGED_AT_ONCE)])


def fit_spectrum(vectors: DataFrame) -> Spectrum | None:
    """The spectrum of all rows of a table with one column of equally long whole-number vectors.

    Each task sends one spectrum, whose size depends on the vectors' length only; at most
    ``MERGED_AT_ONCE`` of them are combined in one place, in as many steps as that takes.
    """
    spectra = vectors.mapInArrow(_spectrum_of, SPECTRUM).checkpoint()
    last = spectra.agg(F.max("slot")).first()[0]
    if last is None:
        return None
    while True:
        spectra = spectra.groupBy(F.floor(F.col("slot") / MERGED_AT_ONCE)).applyInArrow(_merged, SPECTRUM)
        last //= MERGED_AT_ONCE
        if last == 0:
            break
    row = spectra.first()
    return Spectrum(row.n, np.array(row.sums, np.int64), np.array(row.eigenvalues), np.array(row.eigenvectors).reshape(len(row.sums), -1))


def _mean_products(vectors: DataFrame, n: int, sums: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The covariance of all rows along the columns of ``basis``."""

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((basis.shape[1], basis.shape[1]))
        for rows in _matrices(batches):
            along = centred(rows, n, sums) @ basis
            total += along.T @ along
        yield pa.RecordBatch.from_pydict({"products": [total.ravel()]})

    each = vectors.mapInArrow(products, "products array<double>").select(F.posexplode("products").alias("place", "value"))
    width = basis.shape[1]
    cells = each.groupBy("place").agg(F.sum("value").alias("value")).collect()  # one for each pair of columns
    total = np.zeros(width * width)
    for place, value in cells:
        total[place] = value
    return total.reshape(width, width) / n


def _squares(away: np.ndarray) -> pa.Array:
    """The exact sum of squares of each row of whole numbers."""
    if away.size and float(np.abs(away).max()) ** 2 * away.shape[1] >= 2**63:
        away = away.astype(object)
    return pa.array((away * away).sum(axis=1).tolist(), pa.decimal128(38, 0))


def whiten(rows: DataFrame, components: int = 8, vector: str = "vector") -> DataFrame:
    """Every row with its place on the leading principal components, each scaled to variance 1.

    Adds one row per component (numbered from 1 by falling variance): ``component``, ``n`` (vectors
    that the fit used, which are all), ``deviation`` (n squared times the squared distance from the
    mean, exact), ``whitened``, ``explained`` (the component's share of the variance) and
    ``identity_error`` (how far the covariance of ``whitened`` is from the identity at most).
    All other columns are kept; ``vector`` is dropped.

    Rows whose vector is null, empty or has a null part are left out, and so are vectors whose
    length is not the most frequent one (the greater of equally frequent ones).  Repeated rows count as often as
    they occur.  Components without variance are not returned, so equal vectors, a single one or an empty table give no rows.
    """
    work_root(rows.sparkSession)
    out = "n bigint, deviation decimal(38,0), whitened array<double>"
    whole = rows.where(F.forall(vector, lambda x: x.isNotNull()) & (F.size(vector) > 0))
    lengths = whole.groupBy(F.size(vector).alias("length")).count()
    length = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    whole = whole.where(F.size(vector) == (length.length if length else 0)).withColumn(vector, F.col(vector).cast("array<bigint>"))
    own = whole.select(vector)
    found = fit_spectrum(own)
    n, sums, basis = (found.n, found.sums, np.linalg.qr(found.vectors)[0]) if found else (1, np.zeros(1, np.int64), np.zeros((1, 1)))
    # Rayleigh-Ritz: the covariance is almost diagonal in this basis, so its eigenvectors are small, exact corrections.
    variances, turn = np.linalg.eigh(_mean_products(own, n, sums, basis))
    variances, axes = variances[::-1], (basis @ turn)[:, ::-1]
    kept = min(components, int((variances > 1e-12 * max(variances.sum(), 1e-300)).sum()))
    scaled = axes[:, :kept] / np.sqrt(variances[:kept])
    error = float(np.abs(_mean_products(own, n, sums, scaled) - np.eye(kept)).max()) if kept else 0.0
    explained = F.array(*[F.lit(float(share)) for share in variances[:kept] / (variances.sum() or 1)]).cast("array<double>")

    def place(vectors: pa.Array) -> pa.Array:
        data = vectors.flatten().to_numpy().reshape(len(vectors), len(sums))
        along = centred(data, n, sums) @ scaled
        whole_mean, rest = np.divmod(sums, n)
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(data) + 1) * kept, pa.int32()), pa.array(along.ravel()))
        return pa.StructArray.from_arrays([pa.array(np.full(len(data), n)), _squares((data - whole_mean) * n - rest), lists], ["n", "deviation", "whitened"])

    placed = whole.withColumn("_place", F.arrow_udf(place, f"struct<{out}>")(vector)).drop(vector)
    others = [c for c in placed.columns if c != "_place"]
    each = placed.select(*others, "_place.n", "_place.deviation", F.posexplode("_place.whitened").alias("_i", "whitened"))
    return each.select(*others, (F.col("_i") + 1).alias("component"), "n", "deviation", "whitened", F.get(explained, F.col("_i")).alias("explained"), F.lit(error).alias("identity_error"))
