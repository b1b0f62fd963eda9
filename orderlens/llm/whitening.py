"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading directions of the covariance are found without ever forming it: a block of
trial directions is multiplied by the centred data, forwards and back, in passes that Spark
distributes.  A Chebyshev polynomial of the covariance, built by its recurrence with one
pass per degree, damps everything outside the wanted part of the spectrum.  QR makes the
block orthogonal again, and a Rayleigh-Ritz step rotates it into single directions.  This
repeats until the residual of each wanted direction certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm.common import read_table, stored

COMPONENTS = 4
LEVELS = 256
"""Embedding entries are counted in steps of one part in so many."""
BLOCK = 24
"""Trial directions beside the wanted ones; the more, the fewer passes."""
MOST_DEGREES = 12
"""Passes between two Rayleigh-Ritz steps at most."""
RESIDUAL = 1e-13
"""A direction is certified when its residual is at most this share of the largest variance."""
MOST_CYCLES = 100
FLOOR_STEPS = 10
NO_VARIANCE = 1e-12
"""Directions with less than this share of all variance have none but rounding."""


@dataclass
class Whitening:
    """What maps vectors to whitened components: the fit list's size and sums, and scaled directions."""

    n: int
    sums: np.ndarray
    scaled: np.ndarray
    explained: np.ndarray
    identity_error: float

    def project(self, x: np.ndarray) -> np.ndarray:
        return (x - self.sums / self.n) @ self.scaled

    def deviations(self, x: np.ndarray) -> list[int]:
        """Sum over dimensions of (n * x - sum) squared, exact at any size."""
        whole = sum(int(s) ** 2 for s in self.sums)
        return [self.n * self.n * a - 2 * self.n * b + whole
                for a, b in zip((x * x).sum(axis=1).tolist(), (x @ self.sums).tolist())]


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, x): usable embeddings as whole numbers of steps, shorter ones ended by zeros."""
    value = F.col("embedding")
    finite = F.forall(value, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)) & ~F.isnan(c))
    usable = vectors.select("vec_id", "embedding").where(finite)
    dims = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    return usable.select("vec_id", F.concat(
        F.transform(value, lambda c: F.floor(c.cast("double") * LEVELS).cast("long")),
        F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("embedding"))).alias("x"))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _summed(fit: DataFrame, work: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum of ``work`` over all vectors: each task adds up its own, Spark adds up the tasks' cell by cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = work(_matrix(batch.column(0))).ravel()
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = fit.select("x").mapInArrow(run, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return cells.orderBy("cell").toArrow()["value"].to_numpy()


def _lowest_variance(times: Callable[[np.ndarray], np.ndarray], dims: int) -> float:
    """A bound below the covariance's eigenvalues, from a few Lanczos steps."""
    q = np.random.default_rng(1).standard_normal(dims)
    basis, steps = [q / np.linalg.norm(q)], np.zeros((0, 0))
    while True:
        v = times(basis[-1][:, None])[:, 0]
        steps = np.pad(steps, (0, 1))
        steps[:, -1] = steps[-1] = np.array(basis) @ v
        v = v - np.array(basis).T @ (np.array(basis) @ v)
        v -= np.array(basis).T @ (np.array(basis) @ v)
        values, vectors = np.linalg.eigh(steps)
        rest = np.linalg.norm(v)
        if len(basis) == min(FLOOR_STEPS, dims) or rest <= 1e-12 * abs(values[-1]):
            return max(0.0, values[0] - rest * abs(vectors[-1, 0]))
        basis.append(v / rest)


def leading_directions(times: Callable[[np.ndarray], np.ndarray], dims: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Largest eigenvalues, falling, and unit eigenvectors of the covariance that ``times`` multiplies by."""
    low = _lowest_variance(times, dims)
    trial = np.linalg.qr(np.random.default_rng(0).standard_normal((dims, min(dims, wanted + BLOCK))))[0]
    for _ in range(MOST_CYCLES):
        image = times(trial)
        values, rotation = np.linalg.eigh(trial.T @ image)
        values, rotation = values[::-1], rotation[:, ::-1]
        trial, image = trial @ rotation, image @ rotation
        left = np.linalg.norm(image - trial * values, axis=0)[:wanted]
        if left.max(initial=0.0) <= RESIDUAL * abs(values[0]):
            break
        # The unwanted spectrum lies between low and the block's least value; the polynomial is at
        # most 1 there.  Its degree keeps the largest direction from drowning the others.
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-12 * values[0])
        growth = np.arccosh(max((values[0] - middle) / half, 1 + 1e-9))
        degree = int(np.clip(np.log(1e9) / growth, 1, MOST_DEGREES))
        before, now = trial, (image - middle * trial) / half
        for _ in range(degree - 1):
            before, now = now, 2 * (times(now) - middle * now) / half - before
        trial = np.linalg.qr(now / np.linalg.norm(now, axis=0))[0]
    else:
        raise ArithmeticError(f"directions not certified after {MOST_CYCLES} cycles")
    return values[:wanted], trial[:, :wanted]


def fit_whitening(rows: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct vector of ``rows`` (x) once; None if there is no vector."""
    fit = stored(rows.select("x").where(F.size("x") > 0).distinct(), "fit-list")
    first = _summed(fit, lambda x: np.append(x.sum(axis=0), [(x * x).sum(), len(x)]), "long")
    if not len(first):
        return None
    sums, squares, n = first[:-2], int(first[-2]), int(first[-1])
    mean = sums / n
    trace = (n * squares - sum(int(s) ** 2 for s in sums)) / n**2

    def times(directions: np.ndarray) -> np.ndarray:
        def work(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return centred.T @ (centred @ directions)

        return _summed(fit, work, "double").reshape(directions.shape) / n

    values, directions = leading_directions(times, len(sums), min(components, len(sums))) if trace else (
        np.zeros(0), np.zeros((len(sums), 0)))
    some = values > NO_VARIANCE * trace
    scaled = directions[:, some] / np.sqrt(values[some])
    error = np.abs(scaled.T @ times(scaled) - np.eye(some.sum())).max() if some.any() else 0.0
    return Whitening(n, sums, scaled, values[some] / (trace or 1.0), float(error))


def whiten_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) of every usable vector.

    ``vectors`` has ``vec_id`` and ``embedding``; other columns are not read.  Vectors that are
    null or hold null or non-finite entries are left out, shorter ones count as ended by zeros,
    and repeated rows stay but are fitted once.  Components are numbered from 1 by falling
    variance; one without variance is left out, so equal vectors give no rows.
    """
    rows = stored(whole_vectors(vectors), "whole-vectors")
    fitted = fit_whitening(rows, components)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or fitted is None:
                continue
            x, count = _matrix(batch.column(1)), fitted.scaled.shape[1]
            owner = pa.array(np.repeat(np.arange(len(x)), count))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(owner), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(owner), fitted.n)),
                 pa.array(fitted.deviations(x), pa.decimal128(38, 0)).take(owner),
                 pa.array(fitted.project(x).ravel()), pa.array(np.tile(fitted.explained, len(x))),
                 pa.array(np.full(len(owner), fitted.identity_error))], schema.names)

    schema = vectors.select("vec_id").schema.add("component", "integer").add("n", "long").add(
        "deviation", "decimal(38,0)").add("whitened", "double").add("explained", "double").add("identity_error", "double")
    return rows.where(F.size("x") > 0).mapInArrow(run, schema)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The leading whitened components of every embedding."""
    return whiten_vectors(read_table(spark, data_dir, "embeddings")).withColumn("deviation", F.col("deviation").cast("long"))
