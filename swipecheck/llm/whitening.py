"""Whitening of embeddings along the principal components of their distinct vectors.

Partitions keep the spectrum of their vectors' scatter up to date one vector at a time: each adds a centred rank-one
matrix, whose new eigenvalues are the roots of a secular equation.  Spectra are combined a few at a time by the same updates.
A last pass over the vectors projects their covariance onto the basis found, which removes the rounding of many updates.
"""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swipecheck.session import materialize

_EPS = np.finfo(float).eps
_GROUP = 8  # spectra combined in one task
_VECTORS = 2048  # vectors in one block of matrix work


class Spectrum(NamedTuple):
    """``n`` vectors of integers: their sum, and eigenvalues (rising) and eigenvectors (columns) of their scatter around the mean."""

    n: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray

    @classmethod
    def empty(cls, size: int) -> Spectrum:
        return cls(0, np.zeros(size, np.int64), np.zeros(size), np.eye(size))

    def with_vector(self, vector: np.ndarray) -> Spectrum:
        return self.with_spectrum(Spectrum(1, vector, np.zeros(0), np.zeros((len(vector), 0))))

    def with_spectrum(self, other: Spectrum) -> Spectrum:
        """Both together: one update for each direction in which ``other`` varies, and one for the distance of the means."""
        n, values, vectors = self.n + other.n, self.values, self.vectors
        for value, vector in zip(other.values, other.vectors.T):
            if value > 0:
                values, vectors = add_rank_one(values, vectors, np.sqrt(value) * vector)
        if self.n and other.n:
            distance = other.total / other.n - self.total / self.n
            values, vectors = add_rank_one(values, vectors, np.sqrt(self.n * other.n / n) * distance)
        return Spectrum(n, self.total + other.total, values, vectors)

    def row(self) -> dict:
        return {"n": self.n, "total": self.total, "values": self.values, "vectors": self.vectors.ravel()}

    @classmethod
    def of_row(cls, row: dict) -> Spectrum:
        size = len(row["total"])
        return cls(int(row["n"]), np.array(row["total"], np.int64), np.array(row["values"]), np.array(row["vectors"]).reshape(size, size))


def secular_roots(poles: np.ndarray, weights: np.ndarray, steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Roots of ``1 + sum(weights / (poles - x))``: one above each pole, as the nearest pole and the distance from it.

    ``poles`` rise strictly and ``weights`` are positive.  Each step solves the equation for the two poles around a root, with
    the others' effect held fixed, and halves the interval where that leaves it.
    """
    size = len(poles)
    total = weights.sum() * (1 + 8 * _EPS)
    middle = np.append(np.diff(poles), total) / 2
    gaps = poles[None, :] - poles[:, None]
    upper = (1 + (weights / (gaps - middle[:, None])).sum(axis=1) < 0) & (np.arange(size) < size - 1)
    origin = np.arange(size) + upper
    gaps = poles[None, :] - poles[origin][:, None]
    low, high = np.where(upper, -middle, 0.0), np.where(upper, 0.0, middle)
    high[-1] = total
    x = (low + high) / 2
    left = np.tri(size)
    below, above = gaps[np.arange(size), np.arange(size)], np.append(gaps[np.arange(size - 1), np.arange(1, size)], np.inf)
    for _ in range(steps):
        near = 1 / (gaps - x[:, None])
        terms = weights * near
        slopes = terms * near
        value = 1 + terms.sum(axis=1)
        if (np.abs(value) <= 4 * _EPS * (1 + np.abs(terms).sum(axis=1))).all():
            break
        low, high = np.where(value < 0, x, low), np.where(value < 0, high, x)
        to_below, to_above = below - x, np.where(np.isinf(above), 0.0, above - x)
        falling = np.einsum("ij,ij->i", slopes, left)
        rising = slopes.sum(axis=1) - falling
        rest = value - to_below * falling - to_above * rising
        a, b, c = rest, to_below * (rest + to_below * falling) + to_above * (rest + to_above * rising), to_below * to_above * value
        root = np.sqrt(np.maximum(b * b - 4 * a * c, 0))
        with np.errstate(divide="ignore", invalid="ignore"):
            step = np.where(b > 0, 2 * c / (b + root), (b - root) / (2 * a))
            step[-1] = value[-1] * to_below[-1] / rest[-1]
        new = x + step
        x = np.where((new >= low) & (new <= high) & (new != 0), new, (low + high) / 2)
    return origin, x


def add_rank_one(values: np.ndarray, vectors: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (rising) and eigenvectors after adding ``change @ change.T`` to a matrix given by its own."""
    values, vectors, z = values.copy(), vectors.copy(), change @ vectors
    size = np.sqrt(z @ z)
    if not size:
        return values, vectors
    least = 8 * _EPS * max(np.abs(values).max(), size * size)
    active = np.flatnonzero(size * np.abs(z) > least)  # the other directions stay as they are
    kept = []
    for i in active:
        if kept:
            last = kept[-1]
            length = np.hypot(z[last], z[i])
            c, s = z[i] / length, z[last] / length
            if abs((values[i] - values[last]) * c * s) <= least:  # turn equal eigenvalues so that only one of them changes
                vectors[:, [last, i]] = vectors[:, [last, i]] @ np.array([[c, s], [-s, c]])
                values[last], values[i] = values[last] * c * c + values[i] * s * s, values[last] * s * s + values[i] * c * c
                z[last], z[i] = 0.0, length
                kept.pop()
        kept.append(i)
    if kept:
        poles = values[kept]
        origin, x = secular_roots(poles, z[kept] ** 2)
        gaps = (poles[None, :] - poles[origin][:, None]) - x[:, None]  # pole minus root, a row per root
        ratio = -gaps.copy()
        between = poles[None, :] - poles[:, None]  # a column's pole minus a row's
        np.fill_diagonal(between, 1.0)
        # Weights for which the computed roots are exact keep the eigenvectors at right angles.
        ratio /= between.T
        exact = np.sqrt(np.abs(ratio.prod(axis=0))) * np.sign(z[kept])
        turn = exact / gaps
        vectors[:, kept] = vectors[:, kept] @ (turn / np.linalg.norm(turn, axis=1, keepdims=True)).T
        values[kept] = poles[origin] + x
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


_SPECTRUM = "n bigint, total array<bigint>, values array<double>, vectors array<double>"


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Blocks of rows with their ``x`` as a matrix."""
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS):
            part = batch.slice(start, _VECTORS)
            yield part, part.column("x").flatten().to_numpy().reshape(-1, size)


def spectrum(fit: DataFrame, size: int, per_task: int = 2000) -> Spectrum:
    """Spectrum of the vectors ``x`` of ``fit``, each of ``size`` integers.

    Tasks take about ``per_task`` vectors each; their spectra are then combined a few at a time until one is left.
    """

    def updated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Spectrum.empty(size)
        for _, matrix in _matrices(batches, size):
            for vector in matrix:
                found = found.with_vector(vector)
        yield pa.RecordBatch.from_pylist([found.row()])

    def combined(group: pa.Table) -> pa.Table:
        found = Spectrum.empty(size)
        for row in group.to_pylist():
            found = found.with_spectrum(Spectrum.of_row(row))
        return pa.Table.from_pylist([found.row()])

    parts = max(1, -(-fit.count() // per_task))
    spectra = fit.select("x").repartition(parts).mapInArrow(updated, _SPECTRUM)
    while parts > 1:
        parts = -(-parts // _GROUP)
        keyed = spectra.withColumn("_group", F.spark_partition_id() % parts).repartition(parts, "_group")
        spectra = keyed.groupBy("_group").applyInArrow(lambda group: combined(group.drop_columns("_group")), _SPECTRUM)
    found = Spectrum.empty(size)
    for row in spectra.collect():
        found = found.with_spectrum(Spectrum.of_row(row.asDict()))
    return found


def _products(fit: DataFrame, n: int, total: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Covariance of the centred vectors of ``fit`` along the columns of ``basis``."""
    size, width = basis.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width))
        for _, matrix in _matrices(batches, size):
            along = (n * matrix - total) / n @ basis
            sums += along.T @ along
        yield pa.RecordBatch.from_pydict({"place": np.arange(width * width), "value": sums.ravel()})

    sums = fit.select("x").mapInArrow(summed, "place bigint, value double").groupBy("place").agg(F.sum("value").alias("value"))
    found = np.zeros(width * width)
    for row in sums.collect():
        found[row["place"]] = row["value"]
    return found.reshape(width, width) / n


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """``embedding`` in steps of ``1 / scale``, rounded down; null if it is null or has a null or infinite entry or one that is no number."""
    finite = F.forall(embedding, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return F.when(finite, F.transform(embedding, lambda c: F.floor(c.cast("double") * scale).cast("bigint")))


def whiten(embeddings: DataFrame, components: int = 4) -> DataFrame:
    """Place of every embedding along the leading principal components, scaled to unit variance.

    ``embeddings`` has ``vec_id`` and ``embedding``.  Rows without a usable vector (see :func:`whole_numbers`) are left out, as
    are those whose vector is empty or not of the most frequent length (the longer one in a tie).  The components are those
    of the distinct vectors, so copies carry no weight.  Directions in which these do not vary are no components; a single
    distinct vector has none.  Returns one row per embedding and component: ``vec_id``, ``component`` (from 1), ``n``
    (distinct vectors), ``deviation`` (squared distance of the vector from the mean, times ``n`` squared, exact), ``whitened``,
    ``explained`` (share of the variance) and ``identity_error`` (largest error of the whitened vectors' covariance).
    """
    spark = embeddings.sparkSession
    whole = embeddings.select(F.col("vec_id").cast("bigint"), whole_numbers(F.col("embedding")).alias("x")).where(F.size("x") > 0)
    distinct = materialize(whole.select("x").distinct(), "vectors")
    schema = "vec_id bigint, component int, n bigint, deviation decimal(38,0), whitened double, explained double, identity_error double"
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    size = lengths["size"]
    fit = distinct.where(F.size("x") == size)
    found = spectrum(fit, size)
    n, total = found.n, found.total
    covariance = _products(fit, n, total, found.vectors)
    values, turn = np.linalg.eigh(covariance)
    leading = [i for i in np.argsort(-values)[:components] if values[i] > 64 * _EPS * size * np.trace(covariance)]
    scaled = found.vectors @ turn[:, leading] / np.sqrt(values[leading])
    explained = values[leading] / np.trace(covariance)
    error = float(np.abs(_products(fit, n, total, scaled) - np.eye(len(leading))).max(initial=0.0))
    squares = sum(int(t) ** 2 for t in total)

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, matrix in _matrices(batches, size):
            along = (n * matrix - total) / n @ scaled
            own, shared = (matrix * matrix).sum(axis=1).tolist(), (matrix @ total).tolist()
            deviation = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, shared)]
            for i in range(len(leading)):
                yield pa.RecordBatch.from_pydict({
                    "vec_id": part.column("vec_id"), "component": pa.array([i + 1] * len(matrix), pa.int32()), "n": [n] * len(matrix),
                    "deviation": pa.array(deviation, pa.decimal128(38, 0)), "whitened": along[:, i],
                    "explained": [explained[i]] * len(matrix), "identity_error": [error] * len(matrix),
                })

    return whole.where(F.size("x") == size).mapInArrow(placed, schema)
